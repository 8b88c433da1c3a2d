WITH {star_fact},
codes AS (
    SELECT f.version_provider_id AS provider_id, count(DISTINCT d.icd10_code) AS diagnosis_codes
    FROM fact f JOIN {bridge_rows_diagnoses} b USING (encounter_id) JOIN diagnoses d USING (diagnosis_id)
    WHERE f.version_provider_id IS NOT NULL GROUP BY ALL)
SELECT f.version_provider_id AS provider_id, count(*) AS encounters, count(DISTINCT f.version_patient_id) AS unique_patients,
       count(*) FILTER (WHERE f.is_readmission_candidate) AS inpatient_encounters,
       coalesce(any_value(c.diagnosis_codes), 0) AS diagnosis_codes, sum(f.total_allowed_amount) AS total_allowed_amount
FROM fact f LEFT JOIN codes c ON c.provider_id = f.version_provider_id
WHERE f.version_provider_id IS NOT NULL GROUP BY f.version_provider_id
