WITH keyed AS (
    SELECT *, sha256(concat_ws('||', emp_title, emp_length, home_ownership,
        CAST(TRY_CAST(annual_inc AS DECIMAL(18,2)) AS VARCHAR), zip_code, addr_state, grade, sub_grade,
        verification_status)) AS member_id
    FROM loan_records
),
split_customers AS (
    SELECT member_id, emp_title, emp_length, home_ownership, annual_inc, addr_state, zip_code,
        'USA' AS country, grade, sub_grade, verification_status, tot_hi_cred_lim, application_type,
        annual_inc_joint, verification_status_joint
    FROM keyed
),
customers_distinct AS (
    SELECT DISTINCT member_id, emp_title, emp_length, home_ownership,
        TRY_CAST(annual_inc AS DECIMAL(18,2)) AS annual_income, addr_state AS address_state, zip_code AS address_zipcode,
        country AS address_country, grade, sub_grade, verification_status,
        TRY_CAST(tot_hi_cred_lim AS DECIMAL(18,2)) AS total_high_credit_limit, application_type,
        TRY_CAST(annual_inc_joint AS DECIMAL(18,2)) AS join_annual_income, verification_status_joint
    FROM split_customers
),
customers_parsed AS (
    SELECT * REPLACE (TRY_CAST(NULLIF(regexp_replace(emp_length, '[^0-9]', '', 'g'), '') AS INTEGER) AS emp_length)
    FROM customers_distinct
    WHERE annual_income IS NOT NULL
),
tenure_fill AS (
    SELECT CAST(floor(avg(emp_length)) AS INTEGER) AS fill FROM customers_parsed
),
clean_customers AS (
    SELECT member_id, emp_title, COALESCE(emp_length, (SELECT fill FROM tenure_fill)) AS emp_length,
        home_ownership, annual_income,
        CASE WHEN length(address_state) > 2 THEN 'NA' ELSE address_state END AS address_state,
        address_zipcode, address_country, grade, sub_grade, verification_status,
        total_high_credit_limit, application_type, join_annual_income, verification_status_joint,
        TIMESTAMP '2019-12-31 00:00:00' AS ingest_date
    FROM customers_parsed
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
),
split_defaulters AS (
    SELECT member_id, delinq_2yrs, delinq_amnt, pub_rec, pub_rec_bankruptcies, inq_last_6mths,
        total_rec_late_fee, mths_since_last_delinq, mths_since_last_record
    FROM keyed
),
delinquencies AS (
    SELECT member_id, COALESCE(TRY_CAST(trunc(delinq_2yrs) AS INTEGER), 0) AS delinq_2yrs, TRY_CAST(delinq_amnt AS DECIMAL(18,2)) AS delinq_amnt,
        TRY_CAST(trunc(mths_since_last_delinq) AS INTEGER) AS mths_since_last_delinq
    FROM split_defaulters
    WHERE COALESCE(TRY_CAST(trunc(delinq_2yrs) AS INTEGER), 0) > 0 OR COALESCE(mths_since_last_delinq > 0 AND NOT isnan(mths_since_last_delinq), false)
),
flagged AS (
    SELECT member_id FROM split_defaulters WHERE COALESCE(pub_rec > 0 AND NOT isnan(pub_rec), false) OR COALESCE(pub_rec_bankruptcies > 0 AND NOT isnan(pub_rec_bankruptcies), false) OR COALESCE(inq_last_6mths > 0 AND NOT isnan(inq_last_6mths), false)
),
details AS (
    SELECT member_id, COALESCE(TRY_CAST(trunc(pub_rec) AS INTEGER), 0) AS pub_rec,
        COALESCE(TRY_CAST(trunc(pub_rec_bankruptcies) AS INTEGER), 0) AS pub_rec_bankruptcies,
        COALESCE(TRY_CAST(trunc(inq_last_6mths) AS INTEGER), 0) AS inq_last_6mths
    FROM split_defaulters
)
SELECT 'raw' AS stage, (SELECT count(*) FROM loan_records) AS row_count
UNION ALL SELECT 'customers_split', (SELECT count(*) FROM split_customers)
UNION ALL SELECT 'customers_distinct', (SELECT count(*) FROM customers_distinct)
UNION ALL SELECT 'customers_with_income', (SELECT count(*) FROM customers_parsed)
UNION ALL SELECT 'customers_clean', (SELECT count(*) FROM clean_customers)
UNION ALL SELECT 'loans_split', (SELECT count(*) FROM keyed)
UNION ALL SELECT 'loans_complete', (SELECT count(*) FROM clean_loans)
UNION ALL SELECT 'repayments_split', (SELECT count(*) FROM loan_records)
UNION ALL SELECT 'repayments_complete', (SELECT count(*) FROM repayments_typed)
UNION ALL SELECT 'repayments_nonzero', (SELECT count(*) FROM repayments_nonzero)
UNION ALL SELECT 'delinquencies', (SELECT count(*) FROM delinquencies)
UNION ALL SELECT 'flagged_members', (SELECT count(*) FROM flagged)
UNION ALL SELECT 'record_details', (SELECT count(*) FROM details)
