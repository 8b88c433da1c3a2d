WITH {patient_versions}
SELECT * FROM patient_history
