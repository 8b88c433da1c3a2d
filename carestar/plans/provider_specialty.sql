-- Shared CTEs for the source-schema reports (DuckDB): distinct encounters and
-- each provider's specialty name from its latest state.
enc AS (SELECT DISTINCT * FROM encounters),
latest_provider AS (
    SELECT provider_id, specialty_id FROM (
        SELECT provider_id, specialty_id,
               row_number() OVER (PARTITION BY provider_id ORDER BY src DESC, changed_at DESC) AS rn
        FROM (SELECT provider_id, specialty_id, 0 AS src, NULL::TIMESTAMP AS changed_at FROM providers
              UNION ALL
              SELECT provider_id, specialty_id, 1, changed_at FROM provider_updates))
    WHERE rn = 1),
provider_spec AS (
    SELECT l.provider_id, s.specialty_name
    FROM latest_provider l JOIN (SELECT DISTINCT * FROM specialties) s USING (specialty_id))
