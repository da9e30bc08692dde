-- uses: ordered_sales
SELECT row_number() OVER (ORDER BY sale_no) AS customer_key, customer_ref, city, state_full
FROM (FROM ordered_sales QUALIFY sale_no = min(sale_no) OVER (PARTITION BY customer_ref))
