WITH @STORM_CTES@
SELECT year, state AS state_value, count(*)::BIGINT AS n_lines
FROM storm_flagged WHERE tornado AND NOT coalesce(state IN (@STATE_NAMES@), false)
GROUP BY year, state
