WITH @RATIO_CTES@
SELECT 'no_population' AS side, g.state, g.provider_group, g.providers,
       CAST(NULL AS BIGINT) AS seniors
FROM group_counts g
WHERE NOT EXISTS (SELECT 1 FROM population p WHERE p.state = g.state)
UNION ALL
SELECT 'no_providers' AS side, p.state, CAST(NULL AS VARCHAR) AS provider_group,
       CAST(NULL AS BIGINT) AS providers, p.seniors
FROM population p
WHERE NOT EXISTS (SELECT 1 FROM group_counts g WHERE g.state = p.state)
