-- Type 2 provider versions (without surrogate keys): the provider table as the
-- state on 2020-01-01, then each day's last change-feed row; display name and
-- credential are tracked.
pstates AS (
    SELECT provider_id, first_name || ' ' || last_name AS provider_name, credential,
           DATE '2020-01-01' AS state_date, 0 AS prio
    FROM providers
    UNION ALL
    SELECT provider_id, first_name || ' ' || last_name, credential, state_date, 1 FROM (
        SELECT *, CAST(changed_at AS DATE) AS state_date,
               row_number() OVER (PARTITION BY provider_id, CAST(changed_at AS DATE) ORDER BY changed_at DESC) AS rn
        FROM provider_updates)
    WHERE rn = 1),
pmarked AS (
    SELECT *, row_number() OVER w = 1 AS is_first,
           (lag(provider_name) OVER w IS DISTINCT FROM provider_name
            OR lag(credential) OVER w IS DISTINCT FROM credential) AS changed
    FROM pstates WINDOW w AS (PARTITION BY provider_id ORDER BY state_date, prio)),
provider_history AS (
    SELECT provider_id, provider_name, credential,
           CASE WHEN is_first THEN DATE '1900-01-01' ELSE state_date END AS effective_start_date,
           coalesce(lead(state_date) OVER (PARTITION BY provider_id ORDER BY state_date, prio), DATE '9999-12-31')
             AS effective_end_date,
           lead(state_date) OVER (PARTITION BY provider_id ORDER BY state_date, prio) IS NULL AS is_current
    FROM pmarked WHERE is_first OR changed)
