SELECT * FROM ({readmission_rates_all_specialties})
ORDER BY readmission_rate DESC, specialty_name NULLS LAST
LIMIT 1
