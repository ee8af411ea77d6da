WITH @CLAIM_FLAGS_CTE@
SELECT rule, n_failed::BIGINT AS n_failed FROM (
    SELECT 'R1' AS rule, count(*) FILTER (WHERE r1_failed) AS n_failed FROM claim_flags
    UNION ALL SELECT 'R2', count(*) FILTER (WHERE r2_failed) FROM claim_flags
    UNION ALL SELECT 'R3', count(*) FILTER (WHERE r3_failed) FROM claim_flags
    UNION ALL SELECT 'R4', count(*) FILTER (WHERE r4_failed) FROM claim_flags
    UNION ALL SELECT 'R5', count(*) FILTER (WHERE r5_failed) FROM claim_flags
    UNION ALL SELECT 'R6', count(*) FILTER (WHERE r6_failed) FROM claim_flags
    UNION ALL SELECT 'R7', count(*) FILTER (WHERE r7_failed) FROM claim_flags
    UNION ALL SELECT 'R8', count(*) FILTER (WHERE r8_failed) FROM claim_flags
) t
