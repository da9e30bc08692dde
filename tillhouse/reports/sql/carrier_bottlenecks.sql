-- uses: ordered_sales, loaded_logistics_transport
WITH records AS (
    FROM loaded_logistics_transport
    WHERE delivery_date >= dispatch_date
    QUALIFY row_number() OVER (
        PARTITION BY shipping_id ORDER BY delivery_date DESC, dispatch_date DESC, carrier DESC NULLS LAST
    ) = 1
)
SELECT
    carrier,
    month_start AS sale_month,
    count(*) AS orders,
    count(DISTINCT shipping_id) AS shipments,
    avg(processing_time_days) AS avg_processing_days,
    avg(delivery_date - dispatch_date) AS avg_transit_days,
    quantile_cont((delivery_date - sale_date)::DOUBLE, 0.9) AS p90_delivery_days
FROM ordered_sales JOIN records USING (shipping_id)
GROUP BY carrier, month_start
