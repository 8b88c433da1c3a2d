-- Registry load as of 2020-01-01, then every patient's latest state merged as
-- of 2026-01-01 (surrogate keys left out).
WITH reg AS (SELECT DISTINCT patient_id, first_name, last_name, gender, date_of_birth, mrn FROM patients),
snap AS (
    SELECT patient_id, first_name, last_name, gender, date_of_birth, mrn FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY src DESC, changed_at DESC) AS rn
        FROM (SELECT *, 0 AS src, NULL::TIMESTAMP AS changed_at FROM reg
              UNION ALL SELECT patient_id, first_name, last_name, gender, date_of_birth, mrn, 1, changed_at
              FROM patient_updates))
    WHERE rn = 1),
j AS (
    SELECT s.*, r.patient_id IS NULL AS is_new,
           r.patient_id IS NOT NULL AND (r.first_name IS DISTINCT FROM s.first_name
             OR r.last_name IS DISTINCT FROM s.last_name OR r.gender IS DISTINCT FROM s.gender
             OR r.mrn IS DISTINCT FROM s.mrn) AS differs
    FROM snap s LEFT JOIN reg r USING (patient_id)),
aged AS (
    SELECT *, CAST(trunc((20260101 - (year(date_of_birth) * 10000 + month(date_of_birth) * 100
                                     + day(date_of_birth))) / 10000.0) AS INTEGER) AS age_new
    FROM j),
reg_aged AS (
    SELECT *, CAST(trunc((20200101 - (year(date_of_birth) * 10000 + month(date_of_birth) * 100
                                     + day(date_of_birth))) / 10000.0) AS INTEGER) AS age_old
    FROM reg)
SELECT r.patient_id, r.first_name, r.last_name, r.gender, r.date_of_birth, r.age_old AS age,
       CASE WHEN r.age_old IS NULL THEN 'Unknown' WHEN r.age_old < 18 THEN 'Child' WHEN r.age_old < 40 THEN 'Adult'
            WHEN r.age_old < 65 THEN 'Middle Age' ELSE 'Senior' END AS age_group, r.mrn,
       DATE '1900-01-01' AS effective_start_date,
       CASE WHEN a.differs THEN DATE '2026-01-01' ELSE DATE '9999-12-31' END AS effective_end_date,
       NOT coalesce(a.differs, false) AS is_current
FROM reg_aged r LEFT JOIN aged a USING (patient_id)
UNION ALL
SELECT patient_id, first_name, last_name, gender, date_of_birth, age_new,
       CASE WHEN age_new IS NULL THEN 'Unknown' WHEN age_new < 18 THEN 'Child' WHEN age_new < 40 THEN 'Adult'
            WHEN age_new < 65 THEN 'Middle Age' ELSE 'Senior' END, mrn,
       CASE WHEN is_new THEN DATE '1900-01-01' ELSE DATE '2026-01-01' END, DATE '9999-12-31', true
FROM aged WHERE is_new OR differs
