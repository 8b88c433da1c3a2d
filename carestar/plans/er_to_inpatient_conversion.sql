WITH e AS (SELECT DISTINCT * FROM encounters WHERE patient_id IS NOT NULL),
er AS (SELECT * FROM e WHERE encounter_type = 'ER'),
conv AS (
    SELECT DISTINCT er.encounter_id FROM er JOIN e ip
      ON ip.patient_id = er.patient_id AND ip.encounter_type = 'Inpatient'
     AND ip.encounter_date >= er.encounter_date
     AND ip.encounter_date <= er.encounter_date + INTERVAL 24 HOUR)
SELECT strftime(er.encounter_date, '%Y-%m') AS er_month, count(*) AS er_visits,
       count(conv.encounter_id) AS converted,
       count(conv.encounter_id)::DOUBLE / count(*) AS conversion_rate
FROM er LEFT JOIN conv USING (encounter_id)
GROUP BY ALL
