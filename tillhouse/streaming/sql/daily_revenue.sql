-- uses: ordered_sales
SELECT
    sale_date,
    count(*) AS orders,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue_eur,
    coalesce(sum(vat_amount::DECIMAL(24, 2)), 0)::DOUBLE AS vat_eur,
    sum(return_status)::BIGINT AS returns
FROM ordered_sales
GROUP BY sale_date
