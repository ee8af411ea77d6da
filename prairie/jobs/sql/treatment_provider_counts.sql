WITH @TREATMENT_CTE@
SELECT c.state, t.treatment_class, t.treatment_type, count(DISTINCT c.npi)::BIGINT AS n_providers
FROM provider_services c JOIN treatments t ON c.hcpcs_code = t.hcpcs_code
GROUP BY c.state, t.treatment_class, t.treatment_type
