WITH reg AS (SELECT mrn, min(patient_id) AS matched_patient_id FROM patients WHERE mrn IS NOT NULL GROUP BY mrn)
SELECT u.patient_id, u.changed_at, u.mrn, reg.matched_patient_id
FROM (SELECT DISTINCT * FROM patient_updates WHERE mrn IS NOT NULL) u LEFT JOIN reg USING (mrn)
