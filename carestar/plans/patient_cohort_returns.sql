WITH m AS (
    SELECT DISTINCT patient_id, year(encounter_date) * 12 + month(encounter_date) - 1 AS mi
    FROM encounters WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL),
f AS (SELECT patient_id, min(mi) AS ci FROM m GROUP BY ALL),
sizes AS (SELECT ci, count(*) AS cohort_size FROM f GROUP BY ALL)
SELECT printf('%04d-%02d', f.ci // 12, f.ci % 12 + 1) AS cohort_month,
       CAST(m.mi - f.ci AS INTEGER) AS months_since, count(*) AS patients, any_value(s.cohort_size) AS cohort_size
FROM m JOIN f USING (patient_id) JOIN sizes s USING (ci)
GROUP BY f.ci, m.mi - f.ci
