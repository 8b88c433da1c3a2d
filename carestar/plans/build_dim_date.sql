WITH d AS (
    SELECT DISTINCT calendar_date FROM (
        SELECT CAST(encounter_date AS DATE) AS calendar_date FROM encounters
        UNION ALL SELECT CAST(discharge_date AS DATE) FROM encounters
        UNION ALL SELECT procedure_date FROM encounter_procedures
        UNION ALL SELECT claim_date FROM billing)
    WHERE calendar_date IS NOT NULL)
SELECT CAST(strftime(calendar_date, '%Y%m%d') AS INTEGER) AS date_key, calendar_date,
       CAST(day(calendar_date) AS TINYINT) AS day_of_month, CAST(month(calendar_date) AS TINYINT) AS month,
       strftime(calendar_date, '%B') AS month_name, CAST(quarter(calendar_date) AS TINYINT) AS quarter,
       CAST(year(calendar_date) AS SMALLINT) AS year, dayofweek(calendar_date) IN (0, 6) AS is_weekend
FROM d
