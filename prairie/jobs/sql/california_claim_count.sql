SELECT count(*)::BIGINT AS total_cnt FROM provider_services WHERE state = 'CA'
