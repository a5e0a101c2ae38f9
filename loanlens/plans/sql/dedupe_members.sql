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
details AS (
    SELECT member_id, COALESCE(TRY_CAST(trunc(pub_rec) AS INTEGER), 0) AS pub_rec,
        COALESCE(TRY_CAST(trunc(pub_rec_bankruptcies) AS INTEGER), 0) AS pub_rec_bankruptcies,
        COALESCE(TRY_CAST(trunc(inq_last_6mths) AS INTEGER), 0) AS inq_last_6mths
    FROM split_defaulters
),
repeated AS (
    SELECT member_id FROM clean_customers GROUP BY member_id HAVING count(*) > 1
    UNION
    SELECT member_id FROM delinquencies GROUP BY member_id HAVING count(*) > 1
    UNION
    SELECT member_id FROM details GROUP BY member_id HAVING count(*) > 1
),
excluded AS (
    SELECT member_id FROM repeated
    UNION
    SELECT member_id FROM member_exclusions WHERE member_id IS NOT NULL
),
customers_new AS (
    SELECT * FROM clean_customers WHERE member_id NOT IN (SELECT member_id FROM excluded)
),
delinquencies_new AS (
    SELECT * FROM delinquencies WHERE member_id NOT IN (SELECT member_id FROM excluded)
),
details_new AS (
    SELECT * FROM details WHERE member_id NOT IN (SELECT member_id FROM excluded)
)
SELECT 'customers_new' AS table_name, count(*) AS row_count FROM customers_new
UNION ALL SELECT 'delinquencies_new', count(*) FROM delinquencies_new
UNION ALL SELECT 'record_details_new', count(*) FROM details_new
