-- uses: ordered_sales
SELECT
    row_number() OVER (ORDER BY sale_no) AS logistics_key,
    shipping_id,
    processing_time_days,
    channel,
    coalesce(processing_time_days >= 9, false) AS is_delayed
FROM (FROM ordered_sales QUALIFY sale_no = min(sale_no) OVER (PARTITION BY shipping_id))
