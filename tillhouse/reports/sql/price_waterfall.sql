-- uses: ordered_sales
SELECT
    month_start,
    discount_code,
    count(*) AS orders,
    sum(list_cents) / 100 AS list_value_eur,
    sum(list_cents - net_cents) / 100 AS discount_eur,
    sum(net_cents) / 100 AS net_eur,
    sum(vat_amount::DECIMAL(24, 2))::DOUBLE AS vat_eur,
    sum(revenue)::DOUBLE AS revenue_eur,
    sum(list_cents - net_cents) / nullif(sum(list_cents), 0) AS discount_share
FROM (
    SELECT
        *,
        round_even(unit_price_eur * quantity * 100, 0)::HUGEINT AS list_cents,
        round(net_total_calc * 100)::HUGEINT AS net_cents
    FROM ordered_sales
    WHERE revenue IS NOT NULL
)
GROUP BY month_start, discount_code
