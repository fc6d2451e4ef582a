-- uses: silver_claims
SELECT payer, count(*) AS paid_claims, avg(days_to_payment) AS avg_days_to_payment
FROM silver_claims WHERE claim_status IN ('Paid', 'Paid on Appeal') GROUP BY payer
