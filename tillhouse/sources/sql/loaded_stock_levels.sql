-- uses: na_tokens
SELECT
    CASE WHEN product_sku NOT IN (FROM na_tokens) THEN product_sku END AS product_sku,
    count_date,
    stock_on_hand,
    reorder_qty
FROM stock_levels
