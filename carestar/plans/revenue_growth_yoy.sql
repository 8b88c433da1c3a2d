WITH {provider_specialty},
y AS (
    SELECT p.specialty_name, CAST(year(b.claim_date) AS INTEGER) AS claim_year,
           coalesce(sum(b.allowed_amount), 0) AS allowed
    FROM (SELECT DISTINCT * FROM billing) b JOIN enc e USING (encounter_id) JOIN provider_spec p USING (provider_id)
    WHERE b.claim_date IS NOT NULL
    GROUP BY ALL)
SELECT a.specialty_name, a.claim_year, a.allowed, b.allowed AS prior_allowed,
       CASE WHEN b.allowed IS NULL OR b.allowed = 0 THEN NULL
            ELSE (a.allowed - b.allowed)::DOUBLE / b.allowed::DOUBLE END AS growth
FROM y a LEFT JOIN y b ON a.specialty_name IS NOT DISTINCT FROM b.specialty_name AND b.claim_year = a.claim_year - 1
