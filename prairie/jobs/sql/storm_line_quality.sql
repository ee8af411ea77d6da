WITH @STORM_CTES@
SELECT source_file, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE line = '')::BIGINT AS n_blank,
       count(*) FILTER (WHERE NOT readable)::BIGINT AS n_short,
       count(*) FILTER (WHERE readable AND NOT coalesce(state IN (@STATE_NAMES@), false))::BIGINT
         AS n_unmatched_state
FROM storm_scanned GROUP BY source_file
