-- uses: processing_p90, daily_demand, marketing_attribution
SELECT
    coalesce(sum(revenue), 0)::DOUBLE AS total_revenue_eur,
    count(*) AS total_orders,
    avg(revenue) AS avg_order_eur,
    avg(return_status) AS return_rate,
    avg(processing_time_days) AS avg_processing_days,
    avg(customer_feedback) AS avg_feedback,
    coalesce(sum(revenue) FILTER (is_wholesale), 0) / nullif(sum(revenue), 0) AS wholesale_share,
    coalesce(sum(revenue), 0) / nullif(count(DISTINCT [customer_ref]), 0) AS avg_clv_eur,
    count(*) FILTER (processing_time_days >= (FROM processing_p90)) AS p90_alerts,
    count(DISTINCT [product_sku]) AS active_skus,
    (SELECT count(DISTINCT [product_sku]) FROM daily_demand WHERE oos_risk) AS oos_skus,
    coalesce(sum(revenue), 0) / nullif((SELECT sum(simulated_spend_eur) FROM marketing_attribution), 0) AS roas
FROM ordered_sales
