WITH {provider_specialty},
idx AS (SELECT e.encounter_id, e.patient_id, e.discharge_date, p.specialty_name
        FROM enc e JOIN provider_spec p USING (provider_id)
        WHERE e.encounter_type = 'Inpatient' AND e.discharge_date IS NOT NULL),
ret AS (SELECT DISTINCT i.specialty_name, r.encounter_id
        FROM idx i JOIN enc r ON r.patient_id = i.patient_id
         AND r.encounter_date > i.discharge_date
         AND r.encounter_date <= i.discharge_date + INTERVAL 720 HOUR),
tot AS (SELECT specialty_name, count(*) AS total_discharges FROM idx GROUP BY ALL),
rd AS (SELECT specialty_name, count(*) AS readmissions FROM ret GROUP BY ALL)
SELECT t.specialty_name, t.total_discharges, coalesce(rd.readmissions, 0) AS readmissions,
       ((20000 * coalesce(rd.readmissions, 0) + t.total_discharges) // (2 * t.total_discharges)) / 10000.0
         AS readmission_rate
FROM tot t LEFT JOIN rd ON t.specialty_name IS NOT DISTINCT FROM rd.specialty_name
ORDER BY readmission_rate DESC, specialty_name NULLS LAST
