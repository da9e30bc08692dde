-- uses: parsed_versions
-- The winning version of each transaction, if its date is valid.
SELECT *
FROM (FROM parsed_versions QUALIFY seniority = max(seniority) OVER (PARTITION BY transaction_id))
WHERE valid_day IS NOT NULL
