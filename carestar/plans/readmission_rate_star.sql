WITH {star_fact},
idx AS (SELECT * FROM fact WHERE encounter_type_code = 'Inpatient' AND discharge_day IS NOT NULL),
ret AS (SELECT DISTINCT i.encounter_id FROM idx i JOIN fact r ON i.pv <> 'k0' AND r.pv = i.pv
         AND r.admit_date > i.discharge_day AND r.admit_date <= i.discharge_day + INTERVAL 30 DAY),
agg AS (SELECT i.specialty_name, count(*) AS total_discharges, count(ret.encounter_id) AS readmissions
        FROM idx i LEFT JOIN ret USING (encounter_id) GROUP BY ALL)
SELECT specialty_name, total_discharges, readmissions,
       ((20000 * readmissions + total_discharges) // (2 * total_discharges)) / 10000.0 AS readmission_rate
FROM agg ORDER BY readmission_rate DESC, specialty_name NULLS LAST LIMIT 1
