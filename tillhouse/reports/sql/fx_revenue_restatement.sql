-- uses: ordered_sales, loaded_exchange_rates
WITH rates AS (
    SELECT currency, rate_date, max(units_per_eur) AS rate
    FROM loaded_exchange_rates
    WHERE units_per_eur > 0 AND rate_date IS NOT NULL
    GROUP BY ALL
), sales AS (
    SELECT *, unnest(['USD', 'GBP', 'CHF']) AS currency FROM ordered_sales WHERE revenue IS NOT NULL
)
SELECT
    month_start,
    sales.currency,
    count(rate) AS converted_orders,
    count(*) - count(rate) AS unconverted_orders,
    coalesce(sum(revenue) FILTER (rate IS NOT NULL), 0)::DOUBLE AS revenue_eur,
    coalesce(sum(revenue * rate), 0)::DOUBLE AS revenue_fx
FROM sales ASOF LEFT JOIN rates ON sales.currency = rates.currency AND sale_date >= rate_date
GROUP BY month_start, sales.currency
