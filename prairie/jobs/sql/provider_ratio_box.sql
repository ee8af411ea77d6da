WITH @RATIO_CTES@,
q AS (
    SELECT provider_group, count(ratio)::BIGINT AS n,
           quantile_cont(ratio, 0.25) AS q1, quantile_cont(ratio, 0.5) AS median,
           quantile_cont(ratio, 0.75) AS q3
    FROM ratios GROUP BY provider_group
),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT f.provider_group, f.n, f.q1, f.median, f.q3,
       least(min(CASE WHEN r.ratio >= f.lo THEN r.ratio END), f.q1) AS whisker_lo,
       greatest(max(CASE WHEN r.ratio <= f.hi THEN r.ratio END), f.q3) AS whisker_hi,
       count(*) FILTER (WHERE r.ratio < f.lo OR r.ratio > f.hi)::BIGINT AS n_outliers
FROM f JOIN ratios r ON r.provider_group = f.provider_group
GROUP BY f.provider_group, f.n, f.q1, f.median, f.q3
