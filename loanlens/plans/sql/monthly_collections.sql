WITH known AS (
    SELECT id AS loan_id, max(CASE WHEN isnan(total_rec_prncp) THEN 0 ELSE coalesce(total_rec_prncp, 0) END) AS principal,
        max(CASE WHEN isnan(total_rec_int) THEN 0 ELSE coalesce(total_rec_int, 0) END) AS interest,
        max(CASE WHEN isnan(total_rec_late_fee) THEN 0 ELSE coalesce(total_rec_late_fee, 0) END) AS late_fees
    FROM loan_records GROUP BY id
),
month_ends AS (
    SELECT loan_id, date_trunc('month', updated_at)::DATE AS month,
        CASE WHEN isnan(total_rec_prncp) THEN 0 ELSE coalesce(total_rec_prncp, 0) END AS principal,
        CASE WHEN isnan(total_rec_int) THEN 0 ELSE coalesce(total_rec_int, 0) END AS interest,
        CASE WHEN isnan(total_rec_late_fee) THEN 0 ELSE coalesce(total_rec_late_fee, 0) END AS late_fees
    FROM loan_updates SEMI JOIN known USING (loan_id)
    QUALIFY row_number() OVER (PARTITION BY loan_id, month ORDER BY updated_at DESC, update_id DESC) = 1
),
points AS (
    SELECT loan_id, NULL AS month, principal, interest, late_fees FROM known
    UNION ALL SELECT * FROM month_ends
),
paid AS (
    SELECT month, principal::DECIMAL(28,2) - lag(principal::DECIMAL(28,2)) OVER w AS principal,
        interest::DECIMAL(28,2) - lag(interest::DECIMAL(28,2)) OVER w AS interest,
        late_fees::DECIMAL(28,2) - lag(late_fees::DECIMAL(28,2)) OVER w AS late_fees
    FROM points WINDOW w AS (PARTITION BY loan_id ORDER BY month NULLS FIRST)
)
SELECT month, sum(principal) AS principal, sum(interest) AS interest, sum(late_fees) AS late_fees,
    count(*) FILTER (WHERE principal + interest + late_fees > 0) AS paying_loans
FROM paid WHERE month IS NOT NULL GROUP BY month
