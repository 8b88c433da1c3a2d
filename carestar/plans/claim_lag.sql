WITH b AS (SELECT DISTINCT * FROM billing WHERE claim_date IS NOT NULL),
e AS (SELECT DISTINCT * FROM encounters),
j AS (SELECT e.encounter_type,
             datediff('day', coalesce(CAST(e.discharge_date AS DATE), CAST(e.encounter_date AS DATE)), b.claim_date)
               AS lag_days
      FROM b JOIN e USING (encounter_id))
SELECT encounter_type, count(*) AS claims, avg(lag_days) AS avg_lag_days,
       count(*) FILTER (WHERE lag_days > 90) AS late_claims, count(*) FILTER (WHERE lag_days < 0) AS early_claims
FROM j GROUP BY ALL
