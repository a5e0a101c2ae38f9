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
SELECT
    (SELECT count(*) FROM customers_parsed WHERE emp_length IS NULL) AS emp_length_nulls,
    (SELECT count(*) FROM clean_customers WHERE emp_length IS NULL) AS emp_length_nulls_after,
    (SELECT count(*) FROM clean_repayments WHERE last_payment_date IS NULL) AS last_payment_date_nulls,
    (SELECT count(*) FROM clean_repayments WHERE next_payment_date IS NULL) AS next_payment_date_nulls
