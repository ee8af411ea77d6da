WITH @STORM_CTES@
SELECT s.state, coalesce(c.n, 0)::BIGINT AS tornado_count
FROM state_names s
LEFT JOIN (SELECT state, count(*) AS n FROM storm_flagged WHERE counted GROUP BY state) c
  ON c.state = s.state
