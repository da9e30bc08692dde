-- uses: na_tokens
SELECT
    CASE WHEN product_sku NOT IN (FROM na_tokens) THEN product_sku END AS product_sku,
    CASE WHEN product_name NOT IN (FROM na_tokens) THEN product_name END AS product_name,
    CASE WHEN category NOT IN (FROM na_tokens) THEN category END AS category,
    list_price_eur,
    attr_1,
    attr_2,
    attr_3,
    attr_4
FROM product_catalog
