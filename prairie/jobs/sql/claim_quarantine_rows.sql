WITH @CLAIM_FLAGS_CTE@
SELECT npi, last_org_name, first_name, gender, entity_code, state, provider_type, hcpcs_code,
       list_filter([CASE WHEN r1_failed THEN 'R1' END, CASE WHEN r2_failed THEN 'R2' END,
                    CASE WHEN r3_failed THEN 'R3' END, CASE WHEN r4_failed THEN 'R4' END,
                    CASE WHEN r5_failed THEN 'R5' END, CASE WHEN r6_failed THEN 'R6' END,
                    CASE WHEN r7_failed THEN 'R7' END, CASE WHEN r8_failed THEN 'R8' END],
                   lambda x: x IS NOT NULL) AS failed_rules
FROM claim_checked
WHERE error_count > 0
