WITH paid AS (
    SELECT encounter_id, coalesce(sum(allowed_amount), 0)::DOUBLE AS amount
    FROM (SELECT DISTINCT encounter_id FROM encounters) LEFT JOIN (SELECT DISTINCT * FROM billing) USING (encounter_id)
    GROUP BY encounter_id),
codes AS (
    SELECT DISTINCT encounter_id, icd10_code FROM encounter_diagnoses JOIN diagnoses USING (diagnosis_id)
    WHERE icd10_code IS NOT NULL)
SELECT icd10_code, count(*) AS encounters, sum(share) AS allowed_amount
FROM (SELECT icd10_code, amount / count(*) OVER (PARTITION BY encounter_id) AS share
      FROM paid LEFT JOIN codes USING (encounter_id))
GROUP BY icd10_code
