WITH @CLAIM_FLAGS_CTE@
SELECT state, hcpcs_code, count(*)::BIGINT AS n_rows FROM claim_checked
WHERE error_count = 0 AND hcpcs_code IN (@CHECKUP_CODES@)
GROUP BY state, hcpcs_code
