-- uses: loaded_sales_master
-- Every raw row with its parsed values and its price. `seniority` is greater for the version that wins.
WITH plain AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(sale_date AS DATE) END AS any_day,
        list_transform(
            [quantity, unit_price_eur, return_status, postal_code],
            lambda text: CASE
                WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                    AND abs(try_cast(text AS DOUBLE)) < 1e9
                THEN try_cast(text AS DOUBLE) END
        ) AS numbers,
        CAST(CASE discount_code WHEN 'BLACKFRIDAY' THEN 0.2 WHEN 'SUMMER10' THEN 0.1 WHEN 'WELCOME5' THEN 0.05
            ELSE 0 END AS DOUBLE) AS discount_rate,
        row_number() OVER (
            PARTITION BY transaction_id
            ORDER BY sale_date NULLS LAST, received_at NULLS FIRST, customer_ref NULLS FIRST,
                product_sku NULLS FIRST, store_code NULLS FIRST, shipping_id NULLS FIRST, quantity NULLS FIRST,
                unit_price_eur NULLS FIRST, discount_code NULLS FIRST, tax_rate_mwst NULLS FIRST,
                channel NULLS FIRST, payment_method NULLS FIRST, lead_source NULLS FIRST,
                return_status NULLS FIRST, is_wholesale NULLS FIRST, postal_code NULLS FIRST, city NULLS FIRST,
                state_name NULLS FIRST, regional_manager NULLS FIRST, customer_feedback NULLS FIRST,
                processing_time_days NULLS FIRST, internal_note NULLS FIRST
        ) AS seniority
    FROM loaded_sales_master
)
SELECT
    * EXCLUDE (any_day, numbers),
    CASE WHEN any_day BETWEEN DATE '1677-09-22' AND DATE '2262-04-11' THEN any_day END AS valid_day,
    numbers[1] AS units,
    numbers[2] AS price,
    numbers[3] AS return_number,
    CAST(coalesce(trunc(return_number), 0) AS INTEGER) AS returned,
    CAST(trunc(numbers[4]) AS INTEGER) AS postal_number,
    price * (1 - discount_rate) AS net_price_eur,
    round_even(net_price_eur * units * 100, 0) / 100 AS net_total_calc,
    round_even(net_total_calc * 0.19::DOUBLE * 100, 0) / 100 AS vat_amount,
    round_even((net_total_calc + vat_amount) * 100, 0) / 100 AS revenue_eur
FROM plain
