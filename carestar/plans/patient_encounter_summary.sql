WITH e AS (SELECT DISTINCT * FROM encounters WHERE patient_id IS NOT NULL),
b AS (SELECT encounter_id, sum(allowed_amount) AS allowed FROM (SELECT DISTINCT * FROM billing) GROUP BY ALL)
SELECT e.patient_id, min(e.encounter_date) AS first_admission, max(e.encounter_date) AS last_admission,
       count(*) AS encounters, count(*) FILTER (WHERE e.encounter_type = 'Inpatient') AS inpatient_stays,
       count(DISTINCT e.provider_id) AS providers, coalesce(sum(b.allowed), 0) AS total_allowed
FROM e LEFT JOIN b USING (encounter_id)
GROUP BY ALL
