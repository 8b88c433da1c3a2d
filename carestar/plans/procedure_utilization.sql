WITH b AS ({build_bridge_procedures})
SELECT p.cpt_code,
       strftime(strptime(CAST(b.procedure_date_key AS VARCHAR), '%Y%m%d'), '%Y-%m') AS procedure_month,
       count(DISTINCT b.encounter_id) AS encounters
FROM b JOIN procedures p USING (procedure_id) GROUP BY ALL
