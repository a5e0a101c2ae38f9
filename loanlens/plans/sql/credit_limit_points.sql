WITH listed AS (
    SELECT id AS loan_id, sha256(concat_ws('||', emp_title, emp_length, home_ownership,
            CAST(TRY_CAST(annual_inc AS DECIMAL(18,2)) AS VARCHAR), zip_code, addr_state, grade, sub_grade,
            verification_status)) AS member_id,
        TRY_CAST(funded_amnt AS DECIMAL(18,2)) AS funded_amount, TRY_CAST(tot_hi_cred_lim AS DECIMAL(18,2)) AS total_high_credit_limit
    FROM loan_records
    WHERE (loan_amnt IS NOT NULL AND NOT isnan(loan_amnt)) AND (funded_amnt IS NOT NULL AND NOT isnan(funded_amnt)) AND term IS NOT NULL AND (int_rate IS NOT NULL AND NOT isnan(int_rate)) AND (installment IS NOT NULL AND NOT isnan(installment)) AND issue_d IS NOT NULL AND loan_status IS NOT NULL AND purpose IS NOT NULL AND TRY_CAST(annual_inc AS DECIMAL(18,2)) IS NOT NULL
)
SELECT l.loan_id, l.member_id, l.funded_amount, l.total_high_credit_limit,
    CASE
            WHEN l.funded_amount <= l.total_high_credit_limit * 0.10 THEN 800
            WHEN l.funded_amount <= l.total_high_credit_limit * 0.20 THEN 650
            WHEN l.funded_amount <= l.total_high_credit_limit * 0.30 THEN 500
            WHEN l.funded_amount <= l.total_high_credit_limit * 0.50 THEN 250
            WHEN l.funded_amount <= l.total_high_credit_limit * 0.70 THEN 100
            ELSE 0 END AS credit_limit_pts
FROM listed l
