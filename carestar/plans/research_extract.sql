-- Without the patient token, which only the holder of the secret can compute.
WITH e AS (SELECT DISTINCT * FROM encounters WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL),
states AS (
  SELECT patient_id, gender, date_of_birth, 0 AS fed, NULL::TIMESTAMP AS changed_at FROM patients
  UNION ALL SELECT patient_id, gender, date_of_birth, 1, changed_at FROM patient_updates),
latest AS (
  SELECT patient_id, gender, year(date_of_birth) AS birth_year FROM states
  QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY fed DESC, changed_at DESC) = 1),
people AS (
  SELECT p.patient_id, l.gender, l.birth_year, count(*) OVER (PARTITION BY l.gender, l.birth_year) >= 10 AS common
  FROM (SELECT DISTINCT patient_id FROM e) p LEFT JOIN latest l USING (patient_id)),
codes AS (
  SELECT ed.encounter_id, list(DISTINCT d.icd10_code ORDER BY d.icd10_code) AS diagnosis_codes
  FROM encounter_diagnoses ed JOIN diagnoses d USING (diagnosis_id)
  WHERE d.icd10_code IS NOT NULL GROUP BY ALL)
SELECT CASE WHEN common THEN gender END AS gender, CASE WHEN common THEN birth_year END AS birth_year,
       row_number() OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id) AS visit_number,
       CAST(encounter_date AS DATE) - min(CAST(encounter_date AS DATE)) OVER (PARTITION BY patient_id) AS days_since_first,
       encounter_type, CAST(discharge_date AS DATE) - CAST(encounter_date AS DATE) AS length_of_stay_days,
       array_to_string(coalesce(diagnosis_codes, []), ',') AS diagnosis_codes
FROM e JOIN people USING (patient_id) LEFT JOIN codes USING (encounter_id)
