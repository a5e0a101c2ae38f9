WITH repayments_typed AS (
    SELECT id AS loan_id, TRY_CAST(total_rec_prncp AS DECIMAL(18,2)) AS total_principal_received,
        TRY_CAST(total_rec_int AS DECIMAL(18,2)) AS total_interest_received, TRY_CAST(total_rec_late_fee AS DECIMAL(18,2)) AS total_late_fee_received,
        TRY_CAST(total_pymnt AS DECIMAL(18,2)) AS total_payment_received, TRY_CAST(last_pymnt_amnt AS DECIMAL(18,2)) AS last_payment_amount,
        last_pymnt_d AS last_payment_date, next_pymnt_d AS next_payment_date
    FROM loan_records
    WHERE (total_rec_prncp IS NOT NULL AND NOT isnan(total_rec_prncp)) AND (total_rec_int IS NOT NULL AND NOT isnan(total_rec_int)) AND (total_rec_late_fee IS NOT NULL AND NOT isnan(total_rec_late_fee)) AND (total_pymnt IS NOT NULL AND NOT isnan(total_pymnt)) AND (last_pymnt_amnt IS NOT NULL AND NOT isnan(last_pymnt_amnt))
),
repayments_repaired AS (
    SELECT * REPLACE (
        CASE WHEN total_payment_received = 0 AND total_principal_received <> 0
             THEN CAST(total_principal_received + total_interest_received + total_late_fee_received AS DECIMAL(18,2))
             ELSE total_payment_received END AS total_payment_received)
    FROM repayments_typed
),
repayments_nonzero AS (
    SELECT * FROM repayments_repaired WHERE total_payment_received <> 0
),
clean_repayments AS (
    SELECT loan_id, total_principal_received, total_interest_received, total_late_fee_received,
        total_payment_received, last_payment_amount,
        CASE WHEN TRY_CAST(last_payment_date AS DOUBLE) = 0 THEN NULL ELSE last_payment_date END AS last_payment_date,
        CASE WHEN TRY_CAST(next_payment_date AS DOUBLE) = 0 THEN NULL ELSE next_payment_date END AS next_payment_date,
        TIMESTAMP '2019-12-31 00:00:00' AS ingest_date
    FROM repayments_nonzero
)
SELECT * FROM clean_repayments
