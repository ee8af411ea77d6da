"""Result SQL for the jobs, written for DuckDB, used to cross-check results.

Each ``sql/<query>.sql`` file states what one query returns, in plain SQL
over views named ``provider_services``, ``storm_details`` and
``state_seniors``. Shared pieces are written once as ``@NAME@`` blocks:
lookup lists from ``prairie.functions.lookups`` and the common CTEs below
(storm line scan, claim rule flags, provider counts, usable population).
"""

from __future__ import annotations

from importlib import resources

from prairie.functions.lookups import (
    CHECKUP_CODES,
    CLAIM_FIELDS,
    GP_TYPES,
    MHP_TYPES,
    STATE_CODES_50,
    STATE_CODES_52,
    STATE_NAMES,
    TREATMENT_ROWS,
)


def _quoted(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# Storm lines split on every comma (1-based list: field 7 is f[8]).
STORM_CTES = """
storm_parsed AS (
    SELECT year, source_file, landed_at, line, string_split(line, ',') AS f
    FROM storm_details
),
storm_scanned AS (
    SELECT year, source_file, landed_at, line,
           len(f) >= 13 AS readable,
           CASE WHEN len(f) >= 13 THEN f[8] END AS event_id,
           CASE WHEN len(f) >= 13 THEN trim(f[9], '"') END AS state,
           CASE WHEN len(f) >= 13 THEN f[13] END AS event_type
    FROM storm_parsed
),
storm_flagged AS (
    SELECT *,
           coalesce(readable AND contains(event_type, 'Tornado'), false) AS tornado,
           coalesce(readable AND contains(event_type, 'Tornado')
                    AND state IN (@STATE_NAMES@), false) AS counted
    FROM storm_scanned
),
storm_years AS (SELECT DISTINCT year FROM storm_details),
state_names AS (SELECT unnest([@STATE_NAMES@]) AS state),
year_counts AS (
    SELECT y.year, s.state, coalesce(c.n, 0)::BIGINT AS tornado_count
    FROM storm_years y
    CROSS JOIN state_names s
    LEFT JOIN (SELECT year, state, count(*) AS n FROM storm_flagged WHERE counted
               GROUP BY year, state) c
      ON c.year = y.year AND c.state = s.state
)"""

# One row per storm event, from its latest line. Lists count from 1, so field 7 is f[8].
STORM_EVENTS_CTE = """
quoted AS (
    SELECT landed_at, line,
           list_transform(regexp_extract_all(',' || line, ',("([^"]|"")*"|[^",]*)', 1),
                          lambda x: CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END) AS f
    FROM storm_details
    WHERE regexp_full_match(line, '(("([^"]|"")*"|[^",]*),){25}("([^"]|"")*"|[^",]*)', 's')
),
identified AS (
    SELECT *, replace(f[8], ',', '')::BIGINT AS event_id FROM quoted
    WHERE regexp_full_match(replace(f[8], ',', ''), '[0-9]{1,18}')
),
storm_events AS (
    SELECT event_id,
           CASE WHEN regexp_full_match(f[1], '[0-9]{6}') AND regexp_full_match(f[2], '[0-9]{1,2}')
                THEN try_cast(f[1][1:4] || '-' || f[1][5:6] || '-' || f[2] AS DATE) END AS begin_date,
           f[9] AS state, f[13] AS event_type,
           CASE WHEN regexp_full_match(f[18], '[0-9]{1,18}') THEN f[18]::BIGINT END AS injuries,
           CASE WHEN regexp_full_match(f[19], '[0-9]{1,18}') THEN f[19]::BIGINT END AS deaths,
           CASE WHEN regexp_full_match(f[20], '[0-9]+([.][0-9]+)?[KM]?')
                THEN rtrim(f[20], 'KM')::DOUBLE
                     * CASE right(f[20], 1) WHEN 'K' THEN 1000 WHEN 'M' THEN 1000000 ELSE 1 END
           END AS damage,
           f[22] AS tor_scale, f[26] AS narrative,
           min(landed_at) OVER (PARTITION BY event_id) AS first_landed,
           max(landed_at) OVER (PARTITION BY event_id) AS last_landed
    FROM identified
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY landed_at DESC, line DESC) = 1
)"""

# The eight rule failure flags of every claim row.
CLAIM_FLAGS_CTE = """
claim_flags AS (
    SELECT *,
           NOT coalesce(regexp_full_match(npi, '\\p{Nd}+'), false) AS r1_failed,
           NOT coalesce(regexp_full_match(last_org_name, '\\P{Nd}+'), false) AS r2_failed,
           coalesce(entity_code = 'I', false)
             AND NOT coalesce(regexp_full_match(first_name, '\\P{Nd}+'), false) AS r3_failed,
           coalesce(entity_code = 'I', false)
             AND NOT coalesce(upper(gender) IN ('M', 'F'), false) AS r4_failed,
           NOT coalesce(entity_code IN ('I', 'O'), false) AS r5_failed,
           NOT coalesce(upper(state) IN (@STATE_CODES_52@), false) AS r6_failed,
           NOT coalesce(regexp_full_match(provider_type, '[A-Za-z_ -]+'), false) AS r7_failed,
           NOT coalesce(regexp_full_match(hcpcs_code, '[0-9A-Za-z]+'), false) AS r8_failed
    FROM provider_services
),
claim_checked AS (
    SELECT *,
           (r1_failed::INT + r2_failed::INT + r3_failed::INT + r4_failed::INT
            + r5_failed::INT + r6_failed::INT + r7_failed::INT + r8_failed::INT) AS error_count
    FROM claim_flags
)"""

# GP / MHP provider counts and the usable senior population.
RATIO_CTES = """
scoped AS (
    SELECT npi, upper(state) AS state,
           CASE WHEN upper(provider_type) IN (@GP_TYPES@) THEN 'GP' ELSE 'MHP' END
             AS provider_group
    FROM provider_services
    WHERE upper(provider_type) IN (@GP_TYPES@, @MHP_TYPES@)
      AND upper(state) IN (@STATE_CODES_50@)
),
group_counts AS (
    SELECT state, provider_group, count(DISTINCT npi)::BIGINT AS providers
    FROM scoped GROUP BY state, provider_group
),
population AS (
    SELECT state, replace(replace(seniors_raw, '"', ''), ',', '')::BIGINT AS seniors
    FROM state_seniors
    WHERE regexp_full_match(replace(replace(seniors_raw, '"', ''), ',', ''), '[0-9]+')
),
ratios AS (
    SELECT g.state, g.provider_group, p.seniors, g.providers,
           p.seniors::DOUBLE / g.providers AS ratio
    FROM group_counts g JOIN population p ON g.state = p.state
)"""

TREATMENT_CTE = """
treatments(hcpcs_code, treatment_class, treatment_type) AS (VALUES @TREATMENT_VALUES@)"""

_BLOCKS = {
    "@STORM_CTES@": STORM_CTES,
    "@STORM_EVENTS_CTE@": STORM_EVENTS_CTE,
    "@CLAIM_FLAGS_CTE@": CLAIM_FLAGS_CTE,
    "@RATIO_CTES@": RATIO_CTES,
    "@TREATMENT_CTE@": TREATMENT_CTE,
}

_LISTS = {
    "@STATE_NAMES@": _quoted(STATE_NAMES),
    "@STATE_CODES_50@": _quoted(STATE_CODES_50),
    "@STATE_CODES_52@": _quoted(STATE_CODES_52),
    "@CLAIM_FIELDS@": ", ".join(CLAIM_FIELDS),
    "@CHECKUP_CODES@": _quoted(CHECKUP_CODES),
    "@GP_TYPES@": _quoted(GP_TYPES),
    "@MHP_TYPES@": _quoted(MHP_TYPES),
    "@TREATMENT_VALUES@": ", ".join(
        "(" + _quoted(row) + ")" for row in TREATMENT_ROWS),
}


def render(text: str) -> str:
    """Expand the shared blocks, then the lookup lists."""
    for token, block in _BLOCKS.items():
        text = text.replace(token, block.strip())
    for token, values in _LISTS.items():
        text = text.replace(token, values)
    return text


def sql_names() -> list[str]:
    folder = resources.files("prairie.jobs").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    """The rendered result SQL of query ``name``."""
    text = resources.files("prairie.jobs").joinpath("sql", f"{name}.sql").read_text()
    return render(text)


def load_all_sql() -> dict[str, str]:
    return {name: load_sql(name) for name in sql_names()}
