WITH @TREATMENT_CTE@
SELECT c.npi, c.state, c.hcpcs_code, t.treatment_class, t.treatment_type
FROM provider_services c JOIN treatments t ON c.hcpcs_code = t.hcpcs_code
