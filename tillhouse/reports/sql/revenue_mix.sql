-- uses: ordered_sales
WITH members(breakdown, member, revenue) AS (
    SELECT 'channel', channel, revenue FROM ordered_sales
    UNION ALL SELECT 'payment_method', payment_method, revenue FROM ordered_sales
    UNION ALL SELECT 'customer_type', CASE WHEN is_wholesale THEN 'Wholesale' ELSE 'Retail' END, revenue FROM ordered_sales
)
SELECT
    breakdown,
    member,
    count(*) AS orders,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue_eur,
    coalesce(sum(revenue), 0) / nullif((SELECT sum(revenue) FROM ordered_sales), 0) AS revenue_share
FROM members
GROUP BY breakdown, member
