WITH keyed AS (
    SELECT *, sha256(concat_ws('||', emp_title, emp_length, home_ownership,
        CAST(TRY_CAST(annual_inc AS DECIMAL(18,2)) AS VARCHAR), zip_code, addr_state, grade, sub_grade,
        verification_status)) AS member_id
    FROM loan_records
),
clean_loans AS (
    SELECT id AS loan_id, member_id, TRY_CAST(loan_amnt AS DECIMAL(18,2)) AS loan_amount, TRY_CAST(funded_amnt AS DECIMAL(18,2)) AS funded_amount,
        CAST(TRY_CAST(NULLIF(regexp_replace(term, '[^0-9]', '', 'g'), '') AS INTEGER) // 12 AS INTEGER) AS loan_term_years, TRY_CAST(int_rate AS DECIMAL(18,2)) AS interest_rate,
        TRY_CAST(installment AS DECIMAL(18,2)) AS monthly_installment, issue_d AS issue_date, loan_status,
        CASE WHEN purpose IN ('debt_consolidation', 'credit_card', 'home_improvement', 'other', 'major_purchase', 'medical', 'small_business', 'car', 'vacation', 'moving', 'house', 'wedding', 'renewable_energy', 'educational') THEN purpose ELSE 'Other' END AS loan_purpose,
        title AS loan_title, TIMESTAMP '2019-12-31 00:00:00' AS ingest_date
    FROM keyed
    WHERE (loan_amnt IS NOT NULL AND NOT isnan(loan_amnt)) AND (funded_amnt IS NOT NULL AND NOT isnan(funded_amnt)) AND term IS NOT NULL AND (int_rate IS NOT NULL AND NOT isnan(int_rate)) AND (installment IS NOT NULL AND NOT isnan(installment)) AND issue_d IS NOT NULL AND loan_status IS NOT NULL AND purpose IS NOT NULL
),
repayments_typed AS (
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
SELECT p.loan_id, p.last_payment_amount, l.monthly_installment,
    {{last_payment_points|p.last_payment_amount|l.monthly_installment|800|650|500|100}} AS last_payment_pts
FROM clean_repayments p JOIN clean_loans l ON l.loan_id = p.loan_id
