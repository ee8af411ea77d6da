WITH @RATIO_CTES@
SELECT state, seniors,
       max(providers) FILTER (WHERE provider_group = 'GP') AS gp_providers,
       max(providers) FILTER (WHERE provider_group = 'MHP') AS mhp_providers,
       max(ratio) FILTER (WHERE provider_group = 'GP') AS gp_ratio,
       max(ratio) FILTER (WHERE provider_group = 'MHP') AS mhp_ratio
FROM ratios GROUP BY state, seniors
