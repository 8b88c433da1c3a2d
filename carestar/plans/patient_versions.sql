-- Type 2 patient versions (without surrogate keys) replayed from the registry,
-- taken as the state on 2020-01-01, and each day's last change-feed row.
states AS (
    SELECT patient_id, first_name, last_name, gender, date_of_birth, mrn, DATE '2020-01-01' AS state_date, 0 AS prio
    FROM (SELECT DISTINCT * FROM patients)
    UNION ALL
    SELECT patient_id, first_name, last_name, gender, date_of_birth, mrn, state_date, 1 FROM (
        SELECT *, CAST(changed_at AS DATE) AS state_date,
               row_number() OVER (PARTITION BY patient_id, CAST(changed_at AS DATE) ORDER BY changed_at DESC) AS rn
        FROM patient_updates)
    WHERE rn = 1),
marked AS (
    SELECT *, row_number() OVER w = 1 AS is_first,
           (lag(first_name) OVER w IS DISTINCT FROM first_name OR lag(last_name) OVER w IS DISTINCT FROM last_name
            OR lag(gender) OVER w IS DISTINCT FROM gender OR lag(mrn) OVER w IS DISTINCT FROM mrn) AS changed
    FROM states WINDOW w AS (PARTITION BY patient_id ORDER BY state_date, prio)),
opened AS (SELECT * FROM marked WHERE is_first OR changed),
patient_versions AS (
    SELECT patient_id, first_name, last_name, gender, date_of_birth,
           CAST(trunc(((year(state_date) * 10000 + month(state_date) * 100 + day(state_date))
                 - (year(date_of_birth) * 10000 + month(date_of_birth) * 100 + day(date_of_birth))) / 10000.0)
                AS INTEGER) AS age,
           mrn,
           CASE WHEN is_first THEN DATE '1900-01-01' ELSE state_date END AS effective_start_date,
           coalesce(lead(state_date) OVER (PARTITION BY patient_id ORDER BY state_date, prio), DATE '9999-12-31')
             AS effective_end_date,
           lead(state_date) OVER (PARTITION BY patient_id ORDER BY state_date, prio) IS NULL AS is_current
    FROM opened),
patient_history AS (
    SELECT patient_id, first_name, last_name, gender, date_of_birth, age,
           CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 18 THEN 'Child' WHEN age < 40 THEN 'Adult'
                WHEN age < 65 THEN 'Middle Age' ELSE 'Senior' END AS age_group,
           mrn, effective_start_date, effective_end_date, is_current
    FROM patient_versions)
