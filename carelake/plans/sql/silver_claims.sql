SELECT claim_id, patient_id, encounter_id,
       CASE WHEN regexp_full_match(trim(claim_date), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN try_strptime(trim(claim_date), '%Y-%m-%d')::DATE END AS claim_date,
       payer, payer_type, claim_amount::DOUBLE AS claim_amount, paid_amount::DOUBLE AS paid_amount,
       denied_amount::DOUBLE AS denied_amount, patient_responsibility::DOUBLE AS patient_responsibility,
       denial_reason, claim_status, days_to_payment::INTEGER AS days_to_payment,
       CASE WHEN paid_amount IS NULL THEN NULL WHEN claim_amount > 0
            THEN round((paid_amount / claim_amount)::DECIMAL(38, 10), 4)::DOUBLE ELSE 0.0 END AS payment_ratio,
       coalesce(claim_status = 'Denied', false) AS is_denied
FROM (SELECT DISTINCT ON (claim_id) * FROM claims)
