SELECT provider_id, CAST(year(encounter_date) AS INTEGER) AS year,
       count(DISTINCT patient_id) AS patients, count(DISTINCT encounter_id) AS encounters
FROM encounters WHERE provider_id IS NOT NULL AND patient_id IS NOT NULL
GROUP BY ALL
