-- uses: silver_sales
WITH weekly AS (
    SELECT
        product_sku,
        date_trunc('week', sale_date)::DATE AS week,
        coalesce(sum(CAST(revenue_eur AS DECIMAL(21, 2))), 0) AS revenue,
        coalesce(sum(CAST(quantity AS DECIMAL(18, 8))), 0)::DOUBLE AS units
    FROM silver_sales
    GROUP BY ALL
), skus AS (
    SELECT
        product_sku,
        sum(revenue) AS revenue,
        (max(last_week) - min(week)) / 7 + 1 AS weeks,
        sum(units) AS total,
        CASE WHEN total > 0 THEN sqrt(greatest(weeks * sum(units * units) - total * total, 0)) / total END AS variation
    FROM (SELECT *, max(week) OVER () AS last_week FROM weekly)
    WHERE product_sku IS NOT NULL
    GROUP BY product_sku
), placed AS (
    -- With all cents of revenue lined up from the weakest SKU on: the position of this SKU's last, and of the very last.
    SELECT
        *,
        sum((greatest(revenue, 0) * 100)::HUGEINT) OVER (ORDER BY revenue) - 1 AS own_last,
        sum((greatest(revenue, 0) * 100)::HUGEINT) OVER () - 1 AS very_last
    FROM skus
)
SELECT
    product_sku,
    revenue::DOUBLE AS revenue_eur,
    total / weeks AS weekly_units,
    variation,
    CASE
        WHEN revenue > 0 AND own_last * 5 >= very_last THEN 'A'
        WHEN revenue > 0 AND own_last * 20 >= very_last THEN 'B'
        ELSE 'C'
    END AS abc_class,
    CASE WHEN variation <= 0.5 THEN 'X' WHEN variation <= 1 THEN 'Y' ELSE 'Z' END AS xyz_class
FROM placed
