-- uses: parsed_versions
SELECT
    column_name,
    regexp_replace(text, '[0-9]+', '9', 'g') AS shape,
    count(*) AS raw_rows,
    count(DISTINCT text) AS distinct_values,
    min(received_at) AS first_received_at,
    max(received_at) AS last_received_at
FROM (
    SELECT 'sale_date' AS column_name, sale_date AS text, received_at FROM parsed_versions WHERE valid_day IS NULL
    UNION ALL SELECT 'quantity', quantity, received_at FROM parsed_versions WHERE units IS NULL
    UNION ALL SELECT 'unit_price_eur', unit_price_eur, received_at FROM parsed_versions WHERE price IS NULL
    UNION ALL SELECT 'discount_code', discount_code, received_at FROM parsed_versions WHERE discount_rate = 0
    UNION ALL SELECT 'return_status', return_status, received_at FROM parsed_versions WHERE return_number IS NULL
    UNION ALL SELECT 'postal_code', postal_code, received_at FROM parsed_versions
        WHERE coalesce(postal_number, 0) NOT BETWEEN 1000 AND 99999
)
WHERE text IS NOT NULL
GROUP BY ALL
