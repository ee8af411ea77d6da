WITH @STORM_CTES@
SELECT y.year, s.state, coalesce(c.n_lines, 0)::BIGINT AS n_lines,
       coalesce(c.n_events, 0)::BIGINT AS n_events
FROM storm_years y CROSS JOIN state_names s
LEFT JOIN (SELECT year, state, count(*) AS n_lines, count(DISTINCT event_id) AS n_events
           FROM storm_flagged WHERE counted GROUP BY year, state) c
  ON c.year = y.year AND c.state = s.state
