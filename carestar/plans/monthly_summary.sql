WITH {star_fact}
SELECT CAST(year(admit_date) AS INTEGER) AS year, CAST(month(admit_date) AS INTEGER) AS month,
       specialty_name, encounter_type_code, count(*) AS total_encounters, count(DISTINCT pv) AS unique_patients,
       sum(total_allowed_amount) AS total_allowed_amount
FROM fact GROUP BY ALL
