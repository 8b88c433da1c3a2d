WITH b AS ({build_bridge_diagnoses})
SELECT d.icd10_code, count(DISTINCT b.encounter_id) AS encounters,
       count(DISTINCT b.encounter_id) FILTER (WHERE b.is_primary_diagnosis) AS primary_encounters
FROM b JOIN diagnoses d USING (diagnosis_id) GROUP BY ALL
