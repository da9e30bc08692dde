-- uses: ordered_sales
SELECT
    year(sale_date)::INTEGER AS year,
    month(sale_date)::INTEGER AS month,
    monthname(sale_date) AS month_name,
    quarter(sale_date)::INTEGER AS quarter,
    sum(revenue)::DOUBLE AS revenue_eur,
    count(transaction_id) AS orders,
    avg(revenue) AS avg_order_eur,
    sum(vat_amount::DECIMAL(24, 2))::DOUBLE AS total_vat_eur,
    sum(net_total_calc::DECIMAL(24, 2))::DOUBLE AS net_revenue_eur
FROM ordered_sales
GROUP BY 1, 2, 3, 4
ORDER BY 1, 2
