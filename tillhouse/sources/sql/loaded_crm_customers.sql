-- uses: na_tokens
SELECT
    CASE WHEN customer_ref NOT IN (FROM na_tokens) THEN customer_ref END AS customer_ref,
    updated_on,
    CASE WHEN full_name NOT IN (FROM na_tokens) THEN full_name END AS full_name,
    CASE WHEN email NOT IN (FROM na_tokens) THEN email END AS email,
    signup_date,
    CASE WHEN merged_into NOT IN (FROM na_tokens) THEN merged_into END AS merged_into,
    erasure_requested,
    attr_1,
    attr_2
FROM crm_customers
