WITH {star_fact}
SELECT gender, age_group, count(*) AS encounters, count(DISTINCT version_patient_id) AS patients
FROM fact WHERE pv <> 'k0' GROUP BY ALL
