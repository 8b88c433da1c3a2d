WITH r AS (
    SELECT ep.*, row_number() OVER (PARTITION BY ep.encounter_id, ep.procedure_id
                                    ORDER BY ep.encounter_procedure_id DESC) AS rn
    FROM (SELECT DISTINCT * FROM encounter_procedures) ep
    WHERE ep.encounter_id IN (SELECT encounter_id FROM encounters)
      AND ep.procedure_id IN (SELECT procedure_id FROM procedures))
SELECT encounter_id, procedure_id, CAST(strftime(procedure_date, '%Y%m%d') AS INTEGER) AS procedure_date_key
FROM r WHERE rn = 1
