WITH charges AS (
    SELECT npi, hcpcs_code, place_of_service, ltrim(avg_submitted_chrg_amt, '$')::DECIMAL(18, 2) AS charge,
           (ltrim(avg_submitted_chrg_amt, '$')::DECIMAL(18, 2)::DECIMAL(38, 2) * 100)::HUGEINT AS cents
    FROM provider_services
    WHERE hcpcs_code IS NOT NULL AND regexp_full_match(avg_submitted_chrg_amt, '[$]?[0-9]{1,16}([.][0-9]{2})?')
),
sorted AS (
    SELECT hcpcs_code, list_sort(list(cents)) AS v, count(*) - 1 AS last FROM charges GROUP BY hcpcs_code
),
boxes AS (
    SELECT hcpcs_code,
           v[last // 4 + 1] * (4 - last % 4) + coalesce(v[last // 4 + 2], 0) * (last % 4) AS q1,
           v[last * 3 // 4 + 1] * (4 - last * 3 % 4) + coalesce(v[last * 3 // 4 + 2], 0) * (last * 3 % 4) AS q3
    FROM sorted
)
SELECT npi, hcpcs_code, place_of_service, charge, q1 / 400 AS q1, q3 / 400 AS q3,
       CASE WHEN cents * 8 < q1 * 2 - (q3 - q1) * 3 THEN 'low' ELSE 'high' END AS side
FROM charges JOIN boxes USING (hcpcs_code)
WHERE cents * 8 < q1 * 2 - (q3 - q1) * 3 OR cents * 8 > q3 * 2 + (q3 - q1) * 3
