WITH {star_fact}
SELECT dept_id AS department_id, CAST(year(admit_date) AS INTEGER) AS year, CAST(month(admit_date) AS INTEGER) AS month,
       count(*) AS encounters,
       CAST(coalesce(sum(length_of_stay_days) FILTER (WHERE is_readmission_candidate), 0) AS BIGINT) AS bed_days,
       any_value(capacity) AS capacity,
       CASE WHEN any_value(capacity) IS NULL OR any_value(capacity) = 0 THEN NULL
            ELSE coalesce(sum(length_of_stay_days) FILTER (WHERE is_readmission_candidate), 0)::DOUBLE
                 / (any_value(capacity) * day(last_day(make_date(year(admit_date), month(admit_date), 1)))) END AS occupancy
FROM fact WHERE dept_id IS NOT NULL GROUP BY dept_id, year(admit_date), month(admit_date)
