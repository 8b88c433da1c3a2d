WITH t AS (SELECT DISTINCT patient_id, first_name, last_name, date_of_birth, gender, mrn FROM patients),
s AS (SELECT patient_id, first_name, last_name, date_of_birth, gender, mrn FROM (
        SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY changed_at DESC) AS rn FROM patient_updates)
      WHERE rn = 1)
SELECT * FROM s
UNION ALL
SELECT * FROM t WHERE patient_id NOT IN (SELECT patient_id FROM s)
