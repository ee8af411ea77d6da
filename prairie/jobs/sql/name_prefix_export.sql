SELECT npi, last_org_name, first_name, middle_initial, credentials, gender, entity_code, street1, street2, city, zip, state, country, provider_type, participation, place_of_service, hcpcs_code, hcpcs_description, drug_indicator, line_srvc_cnt, bene_unique_cnt, bene_day_srvc_cnt, avg_allowed_amt, avg_submitted_chrg_amt, avg_payment_amt, avg_standardized_amt
FROM provider_services
WHERE starts_with(upper(last_org_name), 'A')
