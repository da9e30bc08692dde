-- uses: fact_sales, processing_p90
SELECT transaction_id, logistics_key, channel, processing_time_days, 'PROCESSING_DELAY_P90' AS alert_type
FROM fact_sales
WHERE processing_time_days >= (FROM processing_p90)
