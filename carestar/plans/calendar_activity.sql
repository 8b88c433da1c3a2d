WITH {star_fact},
roles AS (SELECT 'admission' AS date_role, admit_date AS d FROM fact WHERE admit_date IS NOT NULL
          UNION ALL SELECT 'discharge', discharge_day FROM fact WHERE discharge_day IS NOT NULL)
SELECT date_role, CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
       dayofweek(d) IN (0, 6) AS is_weekend, count(*) AS encounters
FROM roles GROUP BY ALL
