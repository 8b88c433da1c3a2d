SELECT 'providers' AS table_name, 'specialty_id' AS column_name, specialty_id AS missing_value, count(*) AS row_count FROM providers WHERE specialty_id IS NOT NULL AND specialty_id NOT IN (SELECT specialty_id FROM specialties) GROUP BY specialty_id
UNION ALL SELECT 'providers', 'department_id', department_id, count(*) FROM providers WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments) GROUP BY department_id
UNION ALL SELECT 'encounters', 'patient_id', patient_id, count(*) FROM encounters WHERE patient_id IS NOT NULL AND patient_id NOT IN (SELECT patient_id FROM patients) GROUP BY patient_id
UNION ALL SELECT 'encounters', 'provider_id', provider_id, count(*) FROM encounters WHERE provider_id IS NOT NULL AND provider_id NOT IN (SELECT provider_id FROM providers) GROUP BY provider_id
UNION ALL SELECT 'encounters', 'department_id', department_id, count(*) FROM encounters WHERE department_id IS NOT NULL AND department_id NOT IN (SELECT department_id FROM departments) GROUP BY department_id
UNION ALL SELECT 'encounter_diagnoses', 'encounter_id', encounter_id, count(*) FROM encounter_diagnoses WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters) GROUP BY encounter_id
UNION ALL SELECT 'encounter_diagnoses', 'diagnosis_id', diagnosis_id, count(*) FROM encounter_diagnoses WHERE diagnosis_id IS NOT NULL AND diagnosis_id NOT IN (SELECT diagnosis_id FROM diagnoses) GROUP BY diagnosis_id
UNION ALL SELECT 'encounter_procedures', 'encounter_id', encounter_id, count(*) FROM encounter_procedures WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters) GROUP BY encounter_id
UNION ALL SELECT 'encounter_procedures', 'procedure_id', procedure_id, count(*) FROM encounter_procedures WHERE procedure_id IS NOT NULL AND procedure_id NOT IN (SELECT procedure_id FROM procedures) GROUP BY procedure_id
UNION ALL SELECT 'billing', 'encounter_id', encounter_id, count(*) FROM billing WHERE encounter_id IS NOT NULL AND encounter_id NOT IN (SELECT encounter_id FROM encounters) GROUP BY encounter_id
