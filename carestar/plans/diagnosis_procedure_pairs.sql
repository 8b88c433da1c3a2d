WITH enc AS (SELECT DISTINCT encounter_id FROM encounters),
dx AS (SELECT DISTINCT ed.encounter_id, d.icd10_code
       FROM (SELECT DISTINCT * FROM encounter_diagnoses) ed
       JOIN diagnoses d USING (diagnosis_id) JOIN enc USING (encounter_id)),
px AS (SELECT DISTINCT ep.encounter_id, p.cpt_code
       FROM (SELECT DISTINCT * FROM encounter_procedures) ep
       JOIN procedures p USING (procedure_id) JOIN enc USING (encounter_id))
SELECT dx.icd10_code, px.cpt_code, count(*) AS encounter_count
FROM dx JOIN px USING (encounter_id)
GROUP BY ALL
ORDER BY encounter_count DESC, 1, 2
