-- uses: clv_cac_quadrant
SELECT
    quadrant,
    count(customer_key) AS customers,
    count(customer_key) / nullif((SELECT count(*) FROM clv_cac_quadrant), 0) AS customer_share,
    coalesce(sum(clv_eur::DECIMAL(24, 2)), 0)::DOUBLE AS clv_eur
FROM (VALUES ('Star'), ('Optimize'), ('Develop'), ('Churn')) quadrants(quadrant)
LEFT JOIN clv_cac_quadrant USING (quadrant)
GROUP BY quadrant
