WITH stays AS (
    SELECT DISTINCT encounter_id, department_id, CAST(encounter_date AS DATE) AS d_in,
           CAST(discharge_date AS DATE) AS d_out
    FROM encounters
    WHERE encounter_type = 'Inpatient' AND department_id IS NOT NULL
      AND CAST(discharge_date AS DATE) > CAST(encounter_date AS DATE)),
days AS (
    SELECT department_id, encounter_id, unnest(generate_series(d_in, d_out - 1, INTERVAL 1 DAY)) AS census_date
    FROM stays),
census AS (
    SELECT department_id, CAST(census_date AS DATE) AS census_date, count(DISTINCT encounter_id) AS in_house
    FROM days GROUP BY ALL)
SELECT c.department_id, c.census_date, c.in_house, d.capacity,
       coalesce(c.in_house > d.capacity, false) AS over_capacity
FROM census c LEFT JOIN (SELECT DISTINCT * FROM departments) d USING (department_id)
