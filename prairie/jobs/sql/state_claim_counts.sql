SELECT state, count(*)::BIGINT AS total_cnt FROM provider_services GROUP BY state
