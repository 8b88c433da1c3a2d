WITH codes AS (
    SELECT DISTINCT ed.encounter_id, d.icd10_code
    FROM (SELECT DISTINCT * FROM encounter_diagnoses) ed JOIN diagnoses d USING (diagnosis_id)
    WHERE d.icd10_code IS NOT NULL AND ed.encounter_id IN (SELECT encounter_id FROM encounters))
SELECT a.icd10_code AS code_a, b.icd10_code AS code_b, count(*) AS encounters
FROM codes a JOIN codes b ON a.encounter_id = b.encounter_id AND a.icd10_code < b.icd10_code
GROUP BY ALL
