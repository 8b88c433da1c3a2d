WITH {star_fact}
SELECT diagnosis_count, count(*) AS encounters, count(*) FILTER (WHERE procedure_count > 0) AS with_procedures,
       count(*) FILTER (WHERE NOT procedure_count > 0) AS without_procedures
FROM fact GROUP BY ALL
