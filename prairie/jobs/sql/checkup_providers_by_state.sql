WITH @CLAIM_FLAGS_CTE@
SELECT state, count(DISTINCT npi)::BIGINT AS n_providers FROM claim_checked
WHERE error_count = 0 AND hcpcs_code IN (@CHECKUP_CODES@)
GROUP BY state
