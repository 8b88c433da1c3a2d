WITH e AS (SELECT DISTINCT *, CAST(encounter_date AS DATE) AS a, CAST(discharge_date AS DATE) AS d FROM encounters),
born AS (
    SELECT patient_id, arg_max(struct_pack(b := date_of_birth), t).b AS b
    FROM (SELECT patient_id, date_of_birth, TIMESTAMP '0001-01-01' AS t FROM patients
          UNION ALL SELECT patient_id, date_of_birth, changed_at FROM patient_updates)
    GROUP BY patient_id)
SELECT 'discharge_before_admission' AS rule, encounter_id AS row_id FROM e WHERE discharge_date < encounter_date
UNION SELECT 'admission_before_birth', encounter_id FROM e JOIN born USING (patient_id) WHERE a < b
UNION SELECT 'procedure_outside_stay', encounter_procedure_id FROM encounter_procedures JOIN e USING (encounter_id)
      WHERE procedure_date < a OR procedure_date > d
UNION SELECT 'claim_before_admission', billing_id FROM billing JOIN e USING (encounter_id) WHERE claim_date < a
