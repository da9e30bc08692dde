-- uses: na_tokens
SELECT
    CASE WHEN shipping_id NOT IN (FROM na_tokens) THEN shipping_id END AS shipping_id,
    CASE WHEN carrier NOT IN (FROM na_tokens) THEN carrier END AS carrier,
    CASE WHEN warehouse NOT IN (FROM na_tokens) THEN warehouse END AS warehouse,
    dispatch_date,
    delivery_date
FROM logistics_transport
