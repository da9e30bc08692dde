-- uses: ordered_sales
SELECT row_number() OVER (ORDER BY min(sale_no)) AS product_key, product_sku
FROM ordered_sales
GROUP BY product_sku
