WITH onset AS (
  SELECT e.patient_id, d.icd10_code AS code, min(CAST(e.encounter_date AS DATE)) AS day
  FROM encounters e JOIN encounter_diagnoses ed USING (encounter_id) JOIN diagnoses d USING (diagnosis_id)
  WHERE e.patient_id IS NOT NULL AND e.encounter_date IS NOT NULL AND d.icd10_code IS NOT NULL
  GROUP BY ALL),
pairs AS (
  SELECT a.code AS first_code, b.code AS next_code, count(*) AS patients, avg(b.day - a.day) AS avg_days
  FROM onset a JOIN onset b ON a.patient_id = b.patient_id AND a.day < b.day
  WHERE a.code <> b.code
  GROUP BY ALL)
SELECT p.first_code, p.next_code, p.patients, coalesce(r.patients, 0) AS reverse_patients, p.avg_days
FROM pairs p LEFT JOIN pairs r ON r.first_code = p.next_code AND r.next_code = p.first_code
