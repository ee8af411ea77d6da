WITH @CLAIM_FLAGS_CTE@
SELECT npi, last_org_name, first_name, gender, entity_code, state, provider_type, hcpcs_code, r1_failed, r2_failed, r3_failed, r4_failed, r5_failed, r6_failed, r7_failed, r8_failed, error_count::INT AS error_count
FROM claim_checked
