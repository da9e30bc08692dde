-- uses: ordered_sales
SELECT
    lead_source,
    channel,
    is_wholesale,
    count(*) AS orders,
    count(*) FILTER (return_status = 1) AS returned_orders,
    returned_orders / orders AS return_rate,
    returned_orders / orders / nullif(sum(returned_orders) OVER () / sum(orders) OVER (), 0) AS rate_index,
    coalesce(sum(revenue) FILTER (return_status = 1), 0)::DOUBLE AS returned_revenue_eur,
    coalesce(sum(revenue) FILTER (return_status <> 1), 0)::DOUBLE AS kept_revenue_eur
FROM ordered_sales
GROUP BY lead_source, channel, is_wholesale
