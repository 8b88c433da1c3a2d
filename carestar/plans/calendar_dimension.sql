WITH obs AS (
    SELECT min(d) AS a, max(d) AS b FROM (
        SELECT CAST(encounter_date AS DATE) AS d FROM encounters
        UNION ALL SELECT CAST(discharge_date AS DATE) FROM encounters
        UNION ALL SELECT procedure_date FROM encounter_procedures
        UNION ALL SELECT claim_date FROM billing)),
days AS (SELECT CAST(unnest(generate_series(a, b, INTERVAL 1 DAY)) AS DATE) AS calendar_date FROM obs)
SELECT CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_key, calendar_date,
       CAST(day(calendar_date) AS TINYINT) AS day_of_month, CAST(month(calendar_date) AS TINYINT) AS month,
       strftime(calendar_date, '%B') AS month_name, CAST(quarter(calendar_date) AS TINYINT) AS quarter,
       CAST(year(calendar_date) AS SMALLINT) AS year, dayofweek(calendar_date) IN (0, 6) AS is_weekend,
       strftime(calendar_date, '%A') AS weekday_name, strftime(calendar_date, '%Y-%m') AS month_year
FROM days
