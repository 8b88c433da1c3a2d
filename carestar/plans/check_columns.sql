SELECT 'specialties' AS table_name, 'specialty_id' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE specialty_id IS NULL) AS violations FROM specialties
UNION ALL SELECT 'specialties', 'specialty_name', 'max_length', count(*) FILTER (WHERE length(specialty_name) > 100) FROM specialties
UNION ALL SELECT 'specialties', 'specialty_code', 'max_length', count(*) FILTER (WHERE length(specialty_code) > 10) FROM specialties
UNION ALL SELECT 'departments', 'department_id', 'not_null', count(*) FILTER (WHERE department_id IS NULL) FROM departments
UNION ALL SELECT 'departments', 'department_name', 'max_length', count(*) FILTER (WHERE length(department_name) > 100) FROM departments
UNION ALL SELECT 'diagnoses', 'diagnosis_id', 'not_null', count(*) FILTER (WHERE diagnosis_id IS NULL) FROM diagnoses
UNION ALL SELECT 'diagnoses', 'icd10_code', 'max_length', count(*) FILTER (WHERE length(icd10_code) > 10) FROM diagnoses
UNION ALL SELECT 'diagnoses', 'icd10_description', 'max_length', count(*) FILTER (WHERE length(icd10_description) > 200) FROM diagnoses
UNION ALL SELECT 'procedures', 'procedure_id', 'not_null', count(*) FILTER (WHERE procedure_id IS NULL) FROM procedures
UNION ALL SELECT 'procedures', 'cpt_code', 'max_length', count(*) FILTER (WHERE length(cpt_code) > 10) FROM procedures
UNION ALL SELECT 'procedures', 'cpt_description', 'max_length', count(*) FILTER (WHERE length(cpt_description) > 200) FROM procedures
UNION ALL SELECT 'patients', 'patient_id', 'not_null', count(*) FILTER (WHERE patient_id IS NULL) FROM patients
UNION ALL SELECT 'patients', 'first_name', 'max_length', count(*) FILTER (WHERE length(first_name) > 100) FROM patients
UNION ALL SELECT 'patients', 'last_name', 'max_length', count(*) FILTER (WHERE length(last_name) > 100) FROM patients
UNION ALL SELECT 'patients', 'gender', 'max_length', count(*) FILTER (WHERE length(gender) > 1) FROM patients
UNION ALL SELECT 'patients', 'mrn', 'max_length', count(*) FILTER (WHERE length(mrn) > 20) FROM patients
UNION ALL SELECT 'providers', 'provider_id', 'not_null', count(*) FILTER (WHERE provider_id IS NULL) FROM providers
UNION ALL SELECT 'providers', 'first_name', 'max_length', count(*) FILTER (WHERE length(first_name) > 100) FROM providers
UNION ALL SELECT 'providers', 'last_name', 'max_length', count(*) FILTER (WHERE length(last_name) > 100) FROM providers
UNION ALL SELECT 'providers', 'credential', 'max_length', count(*) FILTER (WHERE length(credential) > 20) FROM providers
UNION ALL SELECT 'encounters', 'encounter_id', 'not_null', count(*) FILTER (WHERE encounter_id IS NULL) FROM encounters
UNION ALL SELECT 'encounters', 'encounter_type', 'max_length', count(*) FILTER (WHERE length(encounter_type) > 50) FROM encounters
UNION ALL SELECT 'billing', 'billing_id', 'not_null', count(*) FILTER (WHERE billing_id IS NULL) FROM billing
UNION ALL SELECT 'billing', 'claim_status', 'max_length', count(*) FILTER (WHERE length(claim_status) > 50) FROM billing
