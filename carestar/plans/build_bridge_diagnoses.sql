WITH r AS (
    SELECT ed.*, row_number() OVER (PARTITION BY ed.encounter_id, ed.diagnosis_id
                                    ORDER BY ed.encounter_diagnosis_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM encounter_diagnoses) ed
    WHERE ed.encounter_id IN (SELECT encounter_id FROM encounters)
      AND ed.diagnosis_id IN (SELECT diagnosis_id FROM diagnoses))
SELECT encounter_id, diagnosis_id, diagnosis_sequence, coalesce(diagnosis_sequence = 1, false) AS is_primary_diagnosis
FROM r WHERE rn = 1
