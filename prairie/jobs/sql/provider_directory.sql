WITH rows AS (
    SELECT *, try_cast(nullif(regexp_extract(source_file, '^[^_]*_([0-9]{4})_', 1), '') AS INT) AS year
    FROM provider_services WHERE regexp_full_match(npi, '\p{Nd}+')
),
counted AS (
    SELECT npi, year, last_org_name, first_name, credentials, entity_code, provider_type, city, state, zip,
           count(*) AS n
    FROM rows GROUP BY ALL
)
SELECT npi, last_org_name, first_name, credentials, entity_code, provider_type, city, state, zip,
       min(year) OVER w AS first_year, max(year) OVER w AS last_year, (sum(n) OVER w)::BIGINT AS n_rows
FROM counted
WINDOW w AS (PARTITION BY npi)
QUALIFY row_number() OVER (
    PARTITION BY npi
    ORDER BY year DESC NULLS LAST, n DESC, last_org_name NULLS LAST, first_name NULLS LAST, credentials NULLS LAST,
             entity_code NULLS LAST, provider_type NULLS LAST, city NULLS LAST, state NULLS LAST, zip NULLS LAST
) = 1
