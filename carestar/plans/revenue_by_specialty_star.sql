WITH {star_fact}
SELECT CAST(year(admit_date) AS INTEGER) AS year, CAST(month(admit_date) AS INTEGER) AS month,
       strftime(admit_date, '%B') AS month_name, specialty_name, sum(total_allowed_amount) AS total_allowed_revenue
FROM fact GROUP BY ALL
ORDER BY year, month, total_allowed_revenue DESC, specialty_name
