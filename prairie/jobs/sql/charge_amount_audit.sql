SELECT npi, hcpcs_code, avg_submitted_chrg_amt FROM provider_services
WHERE NOT coalesce(regexp_full_match(avg_submitted_chrg_amt, '\$?[0-9]+(\.[0-9]{2})?'), false)
