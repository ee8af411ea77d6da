WITH @STORM_CTES@,
q AS (
    SELECT year, quantile_cont(tornado_count, 0.25) AS q1, quantile_cont(tornado_count, 0.75) AS q3
    FROM year_counts GROUP BY year
)
SELECT c.year, c.state, c.tornado_count,
       CASE WHEN c.tornado_count < q.q1 - 1.5 * (q.q3 - q.q1) THEN 'low' ELSE 'high' END AS side
FROM year_counts c JOIN q ON c.year = q.year
WHERE c.tornado_count < q.q1 - 1.5 * (q.q3 - q.q1) OR c.tornado_count > q.q3 + 1.5 * (q.q3 - q.q1)
