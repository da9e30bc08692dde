-- uses: ordered_sales, processing_p90
SELECT
    channel,
    count(*) AS alert_count,
    count(*) / sum(count(*)) OVER () AS alert_share,
    count(*) / any_value(channel_orders) AS alert_rate,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue_eur
FROM (SELECT *, count(*) OVER (PARTITION BY channel) AS channel_orders FROM ordered_sales)
WHERE processing_time_days >= (FROM processing_p90)
GROUP BY channel
