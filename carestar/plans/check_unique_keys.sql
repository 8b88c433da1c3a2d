SELECT * FROM (
    SELECT 'specialties' AS table_name, 'specialty_id' AS column_name, CAST(specialty_id AS VARCHAR) AS key_value, count(*) AS occurrences FROM specialties WHERE specialty_id IS NOT NULL GROUP BY specialty_id
    UNION ALL SELECT 'departments', 'department_id', CAST(department_id AS VARCHAR), count(*) FROM departments WHERE department_id IS NOT NULL GROUP BY department_id
    UNION ALL SELECT 'diagnoses', 'diagnosis_id', CAST(diagnosis_id AS VARCHAR), count(*) FROM diagnoses WHERE diagnosis_id IS NOT NULL GROUP BY diagnosis_id
    UNION ALL SELECT 'procedures', 'procedure_id', CAST(procedure_id AS VARCHAR), count(*) FROM procedures WHERE procedure_id IS NOT NULL GROUP BY procedure_id
    UNION ALL SELECT 'patients', 'patient_id', CAST(patient_id AS VARCHAR), count(*) FROM patients WHERE patient_id IS NOT NULL GROUP BY patient_id
    UNION ALL SELECT 'patients', 'mrn', mrn, count(*) FROM patients WHERE mrn IS NOT NULL GROUP BY mrn
    UNION ALL SELECT 'providers', 'provider_id', CAST(provider_id AS VARCHAR), count(*) FROM providers WHERE provider_id IS NOT NULL GROUP BY provider_id
    UNION ALL SELECT 'encounters', 'encounter_id', CAST(encounter_id AS VARCHAR), count(*) FROM encounters WHERE encounter_id IS NOT NULL GROUP BY encounter_id
    UNION ALL SELECT 'encounter_diagnoses', 'encounter_diagnosis_id', CAST(encounter_diagnosis_id AS VARCHAR), count(*) FROM encounter_diagnoses WHERE encounter_diagnosis_id IS NOT NULL GROUP BY encounter_diagnosis_id
    UNION ALL SELECT 'encounter_procedures', 'encounter_procedure_id', CAST(encounter_procedure_id AS VARCHAR), count(*) FROM encounter_procedures WHERE encounter_procedure_id IS NOT NULL GROUP BY encounter_procedure_id
    UNION ALL SELECT 'billing', 'billing_id', CAST(billing_id AS VARCHAR), count(*) FROM billing WHERE billing_id IS NOT NULL GROUP BY billing_id)
WHERE occurrences > 1
