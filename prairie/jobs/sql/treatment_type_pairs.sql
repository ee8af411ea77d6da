WITH @TREATMENT_CTE@,
offered AS (SELECT DISTINCT npi, treatment_type FROM provider_services JOIN treatments USING (hcpcs_code)),
totals AS (SELECT treatment_type, count(*) AS n FROM offered GROUP BY treatment_type)
SELECT a.treatment_type AS type_a, b.treatment_type AS type_b, count(*) AS n_both,
       any_value(ta.n) AS n_a, any_value(tb.n) AS n_b
FROM offered a
JOIN offered b ON a.npi IS NOT DISTINCT FROM b.npi AND a.treatment_type < b.treatment_type
JOIN totals ta ON ta.treatment_type = a.treatment_type
JOIN totals tb ON tb.treatment_type = b.treatment_type
GROUP BY 1, 2
