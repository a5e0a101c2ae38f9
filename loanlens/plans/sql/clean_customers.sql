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
)
SELECT * FROM clean_customers
