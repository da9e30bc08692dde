-- uses: na_tokens
SELECT
    CASE WHEN store_code NOT IN (FROM na_tokens) THEN store_code END AS store_code,
    CASE WHEN city NOT IN (FROM na_tokens) THEN city END AS city,
    CASE WHEN state_name NOT IN (FROM na_tokens) THEN state_name END AS state_name,
    opened_on,
    floor_sqm
FROM store_metadata
