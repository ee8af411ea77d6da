WITH @STORM_CTES@
SELECT state, count(*)::BIGINT AS n, avg(tornado_count) AS mean,
       stddev_samp(tornado_count) AS std, min(tornado_count)::DOUBLE AS min,
       quantile_cont(tornado_count::DOUBLE, 0.25) AS p25,
       quantile_cont(tornado_count::DOUBLE, 0.5) AS p50,
       quantile_cont(tornado_count::DOUBLE, 0.75) AS p75, max(tornado_count)::DOUBLE AS max
FROM year_counts GROUP BY state
