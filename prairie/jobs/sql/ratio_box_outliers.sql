WITH @RATIO_CTES@,
q AS (
    SELECT provider_group, quantile_cont(ratio, 0.25) AS q1, quantile_cont(ratio, 0.75) AS q3
    FROM ratios GROUP BY provider_group
)
SELECT r.state, r.provider_group, r.seniors, r.providers, r.ratio,
       CASE WHEN r.ratio < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM ratios r JOIN q ON r.provider_group = q.provider_group
WHERE r.ratio < q.q1 - 1.5 * (q.q3 - q.q1) OR r.ratio > q.q3 + 1.5 * (q.q3 - q.q1)
