SELECT provider_type,
       CASE WHEN upper(provider_type) IN (@GP_TYPES@) THEN 'GP'
            WHEN upper(provider_type) IN (@MHP_TYPES@) THEN 'MHP'
            ELSE 'else' END AS provider_group,
       NOT coalesce(regexp_full_match(provider_type, '[A-Za-z_ -]+'), false) AS r7_failed,
       count(*)::BIGINT AS n_rows, count(DISTINCT npi)::BIGINT AS n_providers
FROM provider_services GROUP BY provider_type
