WITH p AS (SELECT DISTINCT * FROM patients), pr AS (SELECT DISTINCT * FROM providers),
e AS (SELECT DISTINCT * FROM encounters), ed AS (SELECT DISTINCT * FROM encounter_diagnoses),
ep AS (SELECT DISTINCT * FROM encounter_procedures), b AS (SELECT DISTINCT * FROM billing)
SELECT DISTINCT * FROM (
    SELECT 'encounters' AS table_name, encounter_id AS row_id, 'foreign_key' AS reason FROM e
     WHERE (patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients UNION SELECT patient_id FROM patient_updates))
        OR (provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM providers UNION SELECT provider_id FROM provider_updates))
        OR (department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments))
    UNION ALL SELECT 'providers', provider_id, 'foreign_key' FROM pr
     WHERE (specialty_id IS NOT NULL AND specialty_id NOT IN (SELECT specialty_id FROM specialties))
        OR (department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments))
    UNION ALL SELECT 'encounter_diagnoses', encounter_diagnosis_id, 'foreign_key' FROM ed
     WHERE (encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters))
        OR (diagnosis_id IS NOT NULL AND diagnosis_id NOT IN (SELECT diagnosis_id FROM diagnoses))
    UNION ALL SELECT 'encounter_procedures', encounter_procedure_id, 'foreign_key' FROM ep
     WHERE (encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters))
        OR (procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM procedures))
    UNION ALL SELECT 'billing', billing_id, 'foreign_key' FROM b
     WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters)
    UNION ALL SELECT 'patients', patient_id, 'length' FROM p
     WHERE length(first_name) > 100 OR length(last_name) > 100 OR length(mrn) > 20 OR length(gender) > 1
    UNION ALL SELECT 'providers', provider_id, 'length' FROM pr
     WHERE length(first_name) > 100 OR length(last_name) > 100 OR length(credential) > 20
    UNION ALL SELECT 'encounters', encounter_id, 'length' FROM e WHERE length(encounter_type) > 50
    UNION ALL SELECT 'billing', billing_id, 'length' FROM b WHERE length(claim_status) > 50
    UNION ALL SELECT 'patients', patient_id, 'duplicate_key' FROM p GROUP BY patient_id HAVING count(*) > 1
    UNION ALL SELECT 'providers', provider_id, 'duplicate_key' FROM pr GROUP BY provider_id HAVING count(*) > 1
    UNION ALL SELECT 'encounters', encounter_id, 'duplicate_key' FROM e GROUP BY encounter_id HAVING count(*) > 1
    UNION ALL SELECT 'encounter_diagnoses', encounter_diagnosis_id, 'duplicate_key' FROM ed GROUP BY encounter_diagnosis_id HAVING count(*) > 1
    UNION ALL SELECT 'encounter_procedures', encounter_procedure_id, 'duplicate_key' FROM ep GROUP BY encounter_procedure_id HAVING count(*) > 1
    UNION ALL SELECT 'billing', billing_id, 'duplicate_key' FROM b GROUP BY billing_id HAVING count(*) > 1)
