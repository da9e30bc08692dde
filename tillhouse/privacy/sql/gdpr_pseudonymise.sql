-- uses: kept_versions
SELECT
    transaction_id,
    CASE WHEN regional_manager IS NULL THEN -1
        ELSE dense_rank() OVER (ORDER BY regional_manager NULLS LAST) - 1 END::INTEGER AS regional_manager_id,
    '[REDACTED-GDPR]' AS internal_note_gdpr
FROM kept_versions
