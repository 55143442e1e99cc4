SELECT DISTINCT provider_npi AS npi FROM provider_productivity WHERE provider_npi >= 1000000000
