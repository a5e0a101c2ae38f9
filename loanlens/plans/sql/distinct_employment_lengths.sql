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
)
SELECT emp_length, count(*) AS customers
FROM split_customers GROUP BY emp_length ORDER BY customers DESC, emp_length NULLS FIRST
