WITH @CLAIM_FLAGS_CTE@,
per_file AS (
    SELECT source_file, count(*) AS n_rows,
           count(*) FILTER (WHERE r1_failed) AS R1, count(*) FILTER (WHERE r2_failed) AS R2,
           count(*) FILTER (WHERE r3_failed) AS R3, count(*) FILTER (WHERE r4_failed) AS R4,
           count(*) FILTER (WHERE r5_failed) AS R5, count(*) FILTER (WHERE r6_failed) AS R6,
           count(*) FILTER (WHERE r7_failed) AS R7, count(*) FILTER (WHERE r8_failed) AS R8
    FROM claim_flags GROUP BY source_file
)
SELECT source_file, rule, n_rows::BIGINT AS n_rows, n_failed::BIGINT AS n_failed
FROM per_file
UNPIVOT (n_failed FOR rule IN (R1, R2, R3, R4, R5, R6, R7, R8))
