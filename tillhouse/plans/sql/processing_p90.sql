-- uses: silver_sales
SELECT quantile_cont(processing_time_days::DOUBLE, 0.9) AS p90_days FROM silver_sales
