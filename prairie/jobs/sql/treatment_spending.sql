WITH @TREATMENT_CTE@,
rows AS (
    SELECT DISTINCT p.* FROM provider_services p WHERE hcpcs_code IN (SELECT hcpcs_code FROM treatments)
),
read AS (
    SELECT try_cast(nullif(regexp_extract(source_file, '^[^_]*_([0-9]{4})_', 1), '') AS INT) AS claims_year,
           state, treatment_class, treatment_type, npi,
           coalesce(regexp_full_match(line_srvc_cnt, '[0-9]+([.][0-9]+)?')
                    AND regexp_full_match(avg_payment_amt, '[0-9]+([.][0-9]+)?'), false) AS priced,
           try_cast(line_srvc_cnt AS DOUBLE) AS services, try_cast(avg_payment_amt AS DOUBLE) AS payment
    FROM rows JOIN treatments USING (hcpcs_code)
)
SELECT claims_year, state, treatment_class, treatment_type, count(DISTINCT npi) AS n_providers,
       coalesce(sum(services) FILTER (WHERE priced), 0) AS services,
       coalesce(sum(services * payment) FILTER (WHERE priced), 0) AS payments,
       count(*) FILTER (WHERE NOT priced) AS n_unpriced
FROM read GROUP BY 1, 2, 3, 4
