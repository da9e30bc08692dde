-- uses: processing_p90
SELECT
    (FROM processing_p90) AS p90_days,
    count(*) FILTER (processing_time_days >= (FROM processing_p90)) AS alert_count,
    count(*) FILTER (processing_time_days >= (FROM processing_p90)) / nullif(count(*), 0) AS alert_share,
    avg(processing_time_days) AS avg_days,
    min(processing_time_days) AS min_days,
    max(processing_time_days) AS max_days
FROM silver_sales
