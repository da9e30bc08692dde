-- uses: ordered_sales, dim_stores
SELECT
    CASE grouping(t.state_full, t.city, t.store_code)
        WHEN 0 THEN 'store' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'national' END AS geo_level,
    t.state_full,
    t.city,
    t.store_code,
    count(DISTINCT t.store_key) AS stores,
    count(*) AS orders,
    coalesce(sum(s.revenue), 0)::DOUBLE AS revenue_eur
FROM ordered_sales s
JOIN dim_stores t ON s.store_code IS NOT DISTINCT FROM t.store_code
GROUP BY ROLLUP (t.state_full, t.city, t.store_code)
