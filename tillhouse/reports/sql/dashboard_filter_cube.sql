-- uses: sales_by_customer_state
SELECT
    grouping(state_full, channel, year, is_wholesale)::INTEGER AS filters_off,
    state_full,
    channel,
    year,
    is_wholesale,
    count(*) AS orders,
    count(DISTINCT customer_key) AS customers,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue_eur,
    avg(revenue) AS avg_order_eur,
    avg(return_status) AS return_rate
FROM (SELECT *, year(sale_date)::INTEGER AS year FROM sales_by_customer_state)
GROUP BY CUBE (state_full, channel, year, is_wholesale)
HAVING count(*) > 0
