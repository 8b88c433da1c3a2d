WITH {star_fact}
SELECT CAST(year(admit_date) AS INTEGER) AS year, CAST(month(admit_date) AS INTEGER) AS month,
       strftime(admit_date, '%B') AS month_name, specialty_name, encounter_type_code,
       count(*) AS total_encounters, count(DISTINCT pv) AS unique_patients
FROM fact GROUP BY ALL
ORDER BY year, month, specialty_name, encounter_type_code
