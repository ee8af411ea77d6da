WITH @RATIO_CTES@
SELECT provider_group, count(ratio)::BIGINT AS n, avg(ratio) AS mean,
       stddev_samp(ratio) AS std, min(ratio) AS min,
       quantile_cont(ratio, 0.25) AS p25, quantile_cont(ratio, 0.5) AS p50,
       quantile_cont(ratio, 0.75) AS p75, max(ratio) AS max
FROM ratios GROUP BY provider_group
