WITH {star_fact}
SELECT specialty_name, sum(total_claim_amount) AS total_claim_amount, sum(total_allowed_amount) AS total_allowed_amount,
       sum(total_claim_amount) - sum(total_allowed_amount) AS margin,
       CASE WHEN sum(total_claim_amount) = 0 THEN NULL
            ELSE sum(total_allowed_amount)::DOUBLE / sum(total_claim_amount)::DOUBLE END AS allowed_ratio
FROM fact GROUP BY ALL
