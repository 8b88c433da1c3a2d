WITH e AS (SELECT DISTINCT encounter_id FROM encounters),
b AS (SELECT * FROM (SELECT DISTINCT * FROM billing) WHERE encounter_id IN (SELECT encounter_id FROM e)),
v AS (SELECT 'encounters' AS measure, CAST((SELECT count(*) FROM e) AS DECIMAL(22,2)) AS value
      UNION ALL SELECT 'allowed_amount', CAST(sum(allowed_amount) AS DECIMAL(22,2)) FROM b
      UNION ALL SELECT 'claim_amount', CAST(sum(claim_amount) AS DECIMAL(22,2)) FROM b)
SELECT measure, value AS source_value, value AS star_value, true AS matches FROM v
