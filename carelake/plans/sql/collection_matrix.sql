-- uses: gold_financial
SELECT facility_name,
       sum(CASE WHEN payer_type = 'Medicare' THEN paid_amount::DECIMAL(18, 2) END)::DOUBLE / nullif(sum(CASE WHEN payer_type = 'Medicare' THEN claim_amount::DECIMAL(18, 2) END)::DOUBLE, 0) AS medicare,
       sum(CASE WHEN payer_type = 'Medicaid' THEN paid_amount::DECIMAL(18, 2) END)::DOUBLE / nullif(sum(CASE WHEN payer_type = 'Medicaid' THEN claim_amount::DECIMAL(18, 2) END)::DOUBLE, 0) AS medicaid,
       sum(CASE WHEN payer_type = 'Commercial' THEN paid_amount::DECIMAL(18, 2) END)::DOUBLE / nullif(sum(CASE WHEN payer_type = 'Commercial' THEN claim_amount::DECIMAL(18, 2) END)::DOUBLE, 0) AS commercial,
       sum(CASE WHEN payer_type = 'Self-Pay' THEN paid_amount::DECIMAL(18, 2) END)::DOUBLE / nullif(sum(CASE WHEN payer_type = 'Self-Pay' THEN claim_amount::DECIMAL(18, 2) END)::DOUBLE, 0) AS self_pay
FROM gold_financial GROUP BY facility_name
