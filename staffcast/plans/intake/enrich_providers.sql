-- uses: registry_lookup
SELECT dept_name AS dept, post_pd, provider_npi AS npi, gender, r.* EXCLUDE (npi),
       if(sole_proprietor = 'YES', 1, 0) AS is_sole_prop,
       if("primary", 1, 0) AS is_primary,
       if(gender = 'M', 1, 0) AS is_male
FROM provider_productivity LEFT JOIN registry_lookup AS r ON provider_npi = r.npi
