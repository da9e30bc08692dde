-- uses: silver_sales
WITH bought AS (
    SELECT DISTINCT customer_ref, product_sku FROM silver_sales
    WHERE customer_ref IS NOT NULL AND product_sku IS NOT NULL
    QUALIFY avg(is_wholesale::INT) OVER (PARTITION BY customer_ref) < 0.5
), counted AS (
    SELECT *, count(*) OVER (PARTITION BY product_sku) AS buyers, count(DISTINCT customer_ref) OVER () AS n FROM bought
)
SELECT
    a.product_sku AS sku_a,
    b.product_sku AS sku_b,
    count(*) AS pair_customers,
    a.buyers AS customers_a,
    b.buyers AS customers_b,
    count(*) * a.n / (a.buyers * b.buyers) AS lift,
    count(*) / a.buyers AS confidence_a,
    count(*) / b.buyers AS confidence_b
FROM counted a JOIN counted b ON a.customer_ref = b.customer_ref AND a.product_sku < b.product_sku
GROUP BY a.product_sku, b.product_sku, a.buyers, b.buyers, a.n
HAVING count(*) >= 3 AND count(*) * a.n > a.buyers * b.buyers
