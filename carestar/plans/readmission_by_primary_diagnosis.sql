WITH e AS (SELECT DISTINCT * FROM encounters),
stays AS (SELECT * FROM e WHERE encounter_type = 'Inpatient' AND discharge_date IS NOT NULL
                             AND patient_id IS NOT NULL),
back AS (
    SELECT DISTINCT s.encounter_id FROM stays s JOIN e r
      ON r.patient_id = s.patient_id AND r.encounter_id <> s.encounter_id
     AND CAST(r.encounter_date AS DATE) > CAST(s.discharge_date AS DATE)
     AND CAST(r.encounter_date AS DATE) <= CAST(s.discharge_date AS DATE) + INTERVAL 30 DAY),
prim AS (
    SELECT DISTINCT ed.encounter_id, d.icd10_code
    FROM (SELECT DISTINCT * FROM encounter_diagnoses) ed JOIN diagnoses d USING (diagnosis_id)
    WHERE ed.diagnosis_sequence = 1 AND d.icd10_code IS NOT NULL)
SELECT p.icd10_code, count(*) AS stays, count(b.encounter_id) AS readmitted,
       count(b.encounter_id)::DOUBLE / count(*) AS rate
FROM stays s JOIN prim p USING (encounter_id) LEFT JOIN back b USING (encounter_id)
GROUP BY ALL
