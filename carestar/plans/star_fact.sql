-- The encounter fact of a full load, stated over the source tables (DuckDB):
-- one row per encounter with its resolved attributes; 'Unknown' stands for a
-- failed lookup (surrogate key 0) and pv for the patient version seen.
{provider_specialty},
{patient_versions},
prov_ids AS (SELECT provider_id FROM providers UNION SELECT provider_id FROM provider_updates),
dx AS (SELECT encounter_id, count(DISTINCT diagnosis_id) AS n FROM encounter_diagnoses GROUP BY ALL),
px AS (SELECT encounter_id, count(DISTINCT procedure_id) AS n FROM encounter_procedures GROUP BY ALL),
bl AS (SELECT encounter_id, sum(allowed_amount) AS allowed, sum(claim_amount) AS claimed
       FROM (SELECT DISTINCT * FROM billing) GROUP BY ALL),
fact AS (
    SELECT e.encounter_id,
           CAST(e.encounter_date AS DATE) AS admit_date, CAST(e.discharge_date AS DATE) AS discharge_day,
           CASE WHEN ps.provider_id IS NULL THEN 'Unknown' ELSE ps.specialty_name END AS specialty_name,
           coalesce(e.encounter_type, 'Unknown') AS encounter_type_code,
           CASE WHEN h.patient_id IS NULL THEN 'k0' ELSE h.patient_id || '|' || h.effective_start_date END AS pv,
           h.patient_id AS version_patient_id, h.gender, h.age_group,
           CASE WHEN e.encounter_date IS NOT NULL AND e.provider_id IN (SELECT provider_id FROM prov_ids)
                THEN e.provider_id END AS version_provider_id,
           d.department_id AS dept_id, d.capacity,
           CAST(coalesce(dx.n, 0) AS INTEGER) AS diagnosis_count, CAST(coalesce(px.n, 0) AS INTEGER) AS procedure_count,
           coalesce(bl.allowed, 0) AS total_allowed_amount, coalesce(bl.claimed, 0) AS total_claim_amount,
           CAST(datediff('day', CAST(e.encounter_date AS DATE), CAST(e.discharge_date AS DATE)) AS INTEGER)
             AS length_of_stay_days,
           coalesce(e.encounter_type = 'Inpatient', false) AS is_readmission_candidate
    FROM enc e
    LEFT JOIN provider_spec ps USING (provider_id)
    LEFT JOIN patient_history h ON h.patient_id = e.patient_id
      AND h.effective_start_date <= CAST(e.encounter_date AS DATE)
      AND CAST(e.encounter_date AS DATE) < h.effective_end_date
    LEFT JOIN departments d ON d.department_id = e.department_id
    LEFT JOIN dx ON dx.encounter_id = e.encounter_id
    LEFT JOIN px ON px.encounter_id = e.encounter_id
    LEFT JOIN bl ON bl.encounter_id = e.encounter_id)
