WITH c AS (
    SELECT b.billing_id, e.encounter_type, b.claim_amount
    FROM (SELECT DISTINCT * FROM billing) b JOIN (SELECT DISTINCT * FROM encounters) e USING (encounter_id)
    WHERE b.claim_amount IS NOT NULL),
ranked AS (
    SELECT encounter_type, claim_amount,
           row_number() OVER (PARTITION BY encounter_type ORDER BY claim_amount) AS pos,
           count(*) OVER (PARTITION BY encounter_type) AS n
    FROM c),
med AS (SELECT encounter_type, claim_amount AS group_median FROM ranked WHERE pos = CAST(ceil(n / 2) AS BIGINT))
SELECT c.billing_id, c.encounter_type, c.claim_amount, m.group_median
FROM c JOIN med m ON c.encounter_type IS NOT DISTINCT FROM m.encounter_type
WHERE c.claim_amount > m.group_median * 10
