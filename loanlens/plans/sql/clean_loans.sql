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
)
SELECT * FROM clean_loans
