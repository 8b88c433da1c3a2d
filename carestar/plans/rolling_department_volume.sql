WITH daily AS (
    SELECT department_id, CAST(encounter_date AS DATE) AS admit_date, count(*) AS admissions
    FROM (SELECT DISTINCT * FROM encounters)
    WHERE department_id IS NOT NULL AND encounter_date IS NOT NULL
    GROUP BY ALL)
SELECT a.department_id, a.admit_date, a.admissions, sum(b.admissions) AS admissions_7d
FROM daily a JOIN daily b ON a.department_id = b.department_id
 AND b.admit_date BETWEEN a.admit_date - INTERVAL 6 DAY AND a.admit_date
GROUP BY ALL
