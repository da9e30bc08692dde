-- uses: kept_versions
SELECT
    transaction_id,
    valid_day AS sale_date,
    customer_ref,
    product_sku,
    store_code,
    shipping_id,
    units AS quantity,
    price AS unit_price_eur,
    CASE WHEN discount_rate > 0 THEN discount_code END AS discount_code,
    discount_rate,
    net_price_eur,
    net_total_calc,
    vat_amount,
    revenue_eur,
    coalesce(channel, (
        SELECT channel FROM kept_versions WHERE channel IS NOT NULL GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS channel,
    coalesce(payment_method, (
        SELECT payment_method FROM kept_versions WHERE payment_method IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS payment_method,
    coalesce(lead_source, (
        SELECT lead_source FROM kept_versions WHERE lead_source IS NOT NULL
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
    )) AS lead_source,
    returned AS return_status,
    coalesce(lower(trim(is_wholesale, ' ' || chr(9) || chr(13) || chr(10))) = 'true', false) AS is_wholesale,
    CASE WHEN postal_number BETWEEN 1000 AND 99999 THEN printf('%05d', postal_number) ELSE 'INVALID' END
        AS postal_code_clean,
    city,
    CASE state_name WHEN 'NRW' THEN 'Nordrhein-Westfalen' ELSE state_name END AS state_full,
    customer_feedback,
    processing_time_days
FROM kept_versions
