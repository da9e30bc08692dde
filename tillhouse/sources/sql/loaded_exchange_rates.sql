-- uses: na_tokens
SELECT
    rate_date,
    CASE WHEN currency NOT IN (FROM na_tokens) THEN currency END AS currency,
    units_per_eur
FROM exchange_rates
