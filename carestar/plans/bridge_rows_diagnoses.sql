(SELECT DISTINCT encounter_id, diagnosis_id FROM encounter_diagnoses
 WHERE encounter_id IN (SELECT encounter_id FROM encounters) AND diagnosis_id IN (SELECT diagnosis_id FROM diagnoses))
