WITH @STORM_CTES@,
vals AS (SELECT year, tornado_count::DOUBLE AS v FROM year_counts WHERE year IN (2000, 1980)),
q AS (
    SELECT year, count(v)::BIGINT AS n, avg(v) AS mean, stddev_samp(v) AS std,
           min(v) AS min, quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50,
           quantile_cont(v, 0.75) AS p75, max(v) AS max
    FROM vals GROUP BY year
),
f AS (SELECT *, p25 - 1.5 * (p75 - p25) AS lo, p75 + 1.5 * (p75 - p25) AS hi FROM q),
described AS (
    SELECT f.year, f.n, f.mean, f.std, f.min, f.p25, f.p50, f.p75, f.max,
           least(min(CASE WHEN v.v >= f.lo THEN v.v END), f.p25) AS whisker_lo,
           greatest(max(CASE WHEN v.v <= f.hi THEN v.v END), f.p75) AS whisker_hi,
           count(*) FILTER (WHERE v.v < f.lo OR v.v > f.hi)::BIGINT AS n_outliers
    FROM f JOIN vals v ON v.year = f.year
    GROUP BY f.year, f.n, f.mean, f.std, f.min, f.p25, f.p50, f.p75, f.max
)
SELECT * FROM described
