-- uses: na_tokens
SELECT
    hit_id,
    hit_at,
    received_at,
    visitor_id,
    CASE WHEN hit_type NOT IN (FROM na_tokens) THEN hit_type END AS hit_type,
    CASE WHEN lead_source NOT IN (FROM na_tokens) THEN lead_source END AS lead_source,
    CASE WHEN channel NOT IN (FROM na_tokens) THEN channel END AS channel,
    CASE WHEN product_sku NOT IN (FROM na_tokens) THEN product_sku END AS product_sku
FROM web_traffic
