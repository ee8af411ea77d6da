WITH rows AS (
    SELECT try_cast(nullif(regexp_extract(source_file, '^[^_]*_([0-9]{4})_', 1), '') AS INT) AS claims_year, source_file,
           npi, hcpcs_code, place_of_service, [@CLAIM_FIELDS@] AS f
    FROM provider_services WHERE hcpcs_code IS NOT NULL
),
grouped AS (
    SELECT claims_year, npi, hcpcs_code, place_of_service, count(*) AS n_lines, count(DISTINCT f) AS n_versions,
           count(DISTINCT source_file) AS n_files, list(DISTINCT f) AS v
    FROM rows GROUP BY ALL HAVING count(DISTINCT f) > 1
)
SELECT * EXCLUDE (v),
       list_filter(
           list_transform(string_split('@CLAIM_FIELDS@', ', '), lambda name, i:
               CASE WHEN len(list_filter(v, lambda x: x[i] IS DISTINCT FROM v[1][i])) > 0 THEN name END),
           lambda name: name IS NOT NULL) AS differing_fields
FROM grouped
