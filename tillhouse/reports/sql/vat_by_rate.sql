-- uses: ordered_sales, loaded_product_catalog
SELECT
    month_start,
    vat_percent,
    count(*) AS orders,
    sum(net_total_calc::DECIMAL(24, 2))::DOUBLE AS net_eur,
    sum(round_even(net_total_calc * (vat_percent / 100) * 100, 0)::HUGEINT) / 100 AS vat_due_eur,
    sum(vat_amount::DECIMAL(24, 2))::DOUBLE AS vat_charged_eur
FROM (
    SELECT *, CASE WHEN EXISTS (
        FROM loaded_product_catalog p WHERE p.product_sku = s.product_sku AND lower(p.category) IN ('food', 'books')
    ) THEN 7 ELSE 19 END AS vat_percent
    FROM ordered_sales s
    WHERE net_total_calc IS NOT NULL
)
GROUP BY month_start, vat_percent
