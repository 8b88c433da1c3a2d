SELECT 'specialties' AS table_name, (SELECT count(*) FROM specialties) AS rows_read, (SELECT count(*) FROM (SELECT DISTINCT * FROM specialties)) AS rows_written
UNION ALL SELECT 'departments', (SELECT count(*) FROM departments), (SELECT count(*) FROM (SELECT DISTINCT * FROM departments))
UNION ALL SELECT 'diagnoses', (SELECT count(*) FROM diagnoses), (SELECT count(*) FROM (SELECT DISTINCT * FROM diagnoses))
UNION ALL SELECT 'procedures', (SELECT count(*) FROM procedures), (SELECT count(*) FROM (SELECT DISTINCT * FROM procedures))
UNION ALL SELECT 'patients', (SELECT count(*) FROM patients), (SELECT count(*) FROM (SELECT DISTINCT * FROM patients))
UNION ALL SELECT 'patient_updates', (SELECT count(*) FROM patient_updates), (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_updates))
UNION ALL SELECT 'providers', (SELECT count(*) FROM providers), (SELECT count(*) FROM (SELECT DISTINCT * FROM providers))
UNION ALL SELECT 'provider_updates', (SELECT count(*) FROM provider_updates), (SELECT count(*) FROM (SELECT DISTINCT * FROM provider_updates))
UNION ALL SELECT 'encounters', (SELECT count(*) FROM encounters), (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters))
UNION ALL SELECT 'encounter_diagnoses', (SELECT count(*) FROM encounter_diagnoses), (SELECT count(*) FROM (SELECT DISTINCT * FROM encounter_diagnoses))
UNION ALL SELECT 'encounter_procedures', (SELECT count(*) FROM encounter_procedures), (SELECT count(*) FROM (SELECT DISTINCT * FROM encounter_procedures))
UNION ALL SELECT 'billing', (SELECT count(*) FROM billing), (SELECT count(*) FROM (SELECT DISTINCT * FROM billing))
