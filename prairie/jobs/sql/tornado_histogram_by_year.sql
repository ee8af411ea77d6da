WITH @STORM_CTES@,
bins AS (SELECT unnest(range(0, 8)) AS b),
binned AS (
    SELECT year, least(floor(tornado_count / 20), 7)::INT AS b, count(*) AS n
    FROM year_counts WHERE tornado_count BETWEEN 0 AND 160 GROUP BY ALL
),
hist AS (
    SELECT y.year, (bins.b * 20)::INT AS bin_lo, (bins.b * 20 + 20)::INT AS bin_hi,
           coalesce(binned.n, 0)::BIGINT AS n, bins.b + 1 AS position
    FROM storm_years y CROSS JOIN bins
    LEFT JOIN binned ON binned.year = y.year AND binned.b = bins.b
)
SELECT year, bin_lo, bin_hi, n FROM hist
