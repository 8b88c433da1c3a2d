WITH {star_fact}
SELECT specialty_name, encounter_type_code, count(*) AS stays, avg(length_of_stay_days) AS avg_stay_days,
       max(length_of_stay_days) AS max_stay_days
FROM fact WHERE length_of_stay_days IS NOT NULL GROUP BY ALL
