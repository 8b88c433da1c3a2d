WITH {provider_specialty},
prim AS (
    SELECT DISTINCT ed.encounter_id, d.icd10_code
    FROM (SELECT DISTINCT * FROM encounter_diagnoses) ed JOIN diagnoses d USING (diagnosis_id)
    WHERE ed.diagnosis_sequence = 1 AND d.icd10_code IS NOT NULL),
counts AS (
    SELECT p.specialty_name, prim.icd10_code, count(*) AS encounters
    FROM prim JOIN enc e USING (encounter_id) JOIN provider_spec p USING (provider_id)
    GROUP BY ALL)
SELECT specialty_name, CAST(rank AS INTEGER) AS rank, icd10_code, encounters FROM (
    SELECT *, row_number() OVER (PARTITION BY specialty_name ORDER BY encounters DESC, icd10_code) AS rank
    FROM counts)
WHERE rank <= 5
