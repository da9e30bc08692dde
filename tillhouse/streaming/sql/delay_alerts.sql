-- uses: loaded_sales_master
SELECT transaction_id, received_at AS alerted_at, processing_time_days, 'PROCESSING_DELAY_P90' AS alert_type
FROM loaded_sales_master
WHERE transaction_id IS NOT NULL AND processing_time_days >= 9
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, processing_time_days DESC) = 1
