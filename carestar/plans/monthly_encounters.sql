WITH {provider_specialty}
SELECT strftime(e.encounter_date, '%Y-%m') AS encounter_month, p.specialty_name, e.encounter_type,
       count(*) AS total_encounters, count(DISTINCT e.patient_id) AS unique_patients
FROM enc e JOIN provider_spec p USING (provider_id)
GROUP BY ALL
ORDER BY 1, 2, 3
