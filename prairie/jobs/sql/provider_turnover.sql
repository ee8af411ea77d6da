WITH rows AS (
    SELECT try_cast(nullif(regexp_extract(source_file, '^[^_]*_([0-9]{4})_', 1), '') AS INT) AS y, * FROM provider_services
),
seen AS (
    SELECT DISTINCT y, upper(state) AS state, npi,
           CASE WHEN upper(provider_type) IN (@GP_TYPES@) THEN 'GP' ELSE 'MHP' END AS g
    FROM rows
    WHERE y IS NOT NULL AND upper(provider_type) IN (@GP_TYPES@, @MHP_TYPES@) AND upper(state) IN (@STATE_CODES_50@)
),
years AS (SELECT DISTINCT y FROM rows WHERE y - 1 IN (SELECT y FROM rows)),
pairs AS (
    SELECT y, state, npi, g, true AS now FROM seen
    UNION ALL SELECT y + 1, state, npi, g, false FROM seen
),
either AS (
    SELECT y, state, npi, g, bool_or(now) AS now, bool_or(NOT now) AS before FROM pairs GROUP BY ALL
),
elsewhere AS (SELECT *, bool_or(now) OVER w AS any_now, bool_or(before) OVER w AS any_before FROM either WINDOW w AS (PARTITION BY y, npi, g))
SELECT y AS claims_year, state, g AS provider_group, count(*) FILTER (WHERE before) AS previous_providers,
       count(*) FILTER (WHERE now) AS providers, count(*) FILTER (WHERE NOT before) AS joined,
       count(*) FILTER (WHERE NOT now) AS departed, count(*) FILTER (WHERE NOT before AND any_before) AS moved_in,
       count(*) FILTER (WHERE NOT now AND any_now) AS moved_out
FROM elsewhere WHERE y IN (SELECT y FROM years) GROUP BY 1, 2, 3
