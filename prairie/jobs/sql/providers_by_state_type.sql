SELECT state, provider_type, count(*)::BIGINT AS n_rows,
       count(DISTINCT npi)::BIGINT AS n_providers
FROM provider_services GROUP BY state, provider_type
