WITH {provider_specialty}
SELECT strftime(b.claim_date, '%Y-%m') AS claim_month, p.specialty_name,
       sum(b.allowed_amount) AS total_allowed_amount
FROM (SELECT DISTINCT * FROM billing) b
JOIN enc e USING (encounter_id)
JOIN provider_spec p USING (provider_id)
GROUP BY ALL
ORDER BY total_allowed_amount DESC NULLS LAST, 1, 2
