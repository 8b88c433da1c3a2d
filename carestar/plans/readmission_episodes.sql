WITH e AS (
    SELECT DISTINCT encounter_id, patient_id, encounter_date,
           CASE WHEN discharge_date >= encounter_date THEN discharge_date ELSE encounter_date END AS visit_end
    FROM encounters WHERE patient_id IS NOT NULL AND encounter_date IS NOT NULL),
flagged AS (
    SELECT *, CASE WHEN lag(visit_end) OVER w IS NULL
                     OR encounter_date > lag(visit_end) OVER w + INTERVAL 720 HOUR THEN 1 ELSE 0 END AS new_ep
    FROM e WINDOW w AS (PARTITION BY patient_id ORDER BY encounter_date, encounter_id)),
numbered AS (
    SELECT *, sum(new_ep) OVER (PARTITION BY patient_id ORDER BY encounter_date, encounter_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_number
    FROM flagged)
SELECT encounter_id, patient_id, CAST(episode_number AS INTEGER) AS episode_number,
       CAST(row_number() OVER (PARTITION BY patient_id, episode_number ORDER BY encounter_date, encounter_id)
            AS INTEGER) AS position,
       CAST(count(*) OVER (PARTITION BY patient_id, episode_number) AS INTEGER) AS episode_size
FROM numbered
