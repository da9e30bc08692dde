-- uses: ordered_sales
SELECT row_number() OVER (ORDER BY sale_no) AS store_key, store_code, city, state_full
FROM (FROM ordered_sales QUALIFY sale_no = min(sale_no) OVER (PARTITION BY store_code))
