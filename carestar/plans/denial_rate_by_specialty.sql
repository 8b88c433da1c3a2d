WITH {provider_specialty}
SELECT p.specialty_name, CAST(year(b.claim_date) AS INTEGER) AS claim_year, count(*) AS claims,
       count(*) FILTER (WHERE lower(regexp_replace(b.claim_status, '^\s+|\s+$', '', 'g')) = 'denied') AS denied_claims,
       (count(*) FILTER (WHERE lower(regexp_replace(b.claim_status, '^\s+|\s+$', '', 'g')) = 'denied'))::DOUBLE
         / count(*) AS denial_rate
FROM (SELECT DISTINCT * FROM billing) b JOIN enc e USING (encounter_id) JOIN provider_spec p USING (provider_id)
GROUP BY ALL
