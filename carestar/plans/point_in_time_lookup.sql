WITH {patient_versions},
e AS (SELECT DISTINCT encounter_id, patient_id, encounter_date FROM encounters)
SELECT e.encounter_id, e.patient_id, h.effective_start_date AS version_start_date
FROM e LEFT JOIN patient_history h ON h.patient_id = e.patient_id
 AND h.effective_start_date <= CAST(e.encounter_date AS DATE) AND CAST(e.encounter_date AS DATE) < h.effective_end_date
