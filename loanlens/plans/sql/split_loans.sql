WITH keyed AS (
    SELECT *, sha256(concat_ws('||', emp_title, emp_length, home_ownership,
        CAST(TRY_CAST(annual_inc AS DECIMAL(18,2)) AS VARCHAR), zip_code, addr_state, grade, sub_grade,
        verification_status)) AS member_id
    FROM loan_records
)
SELECT id AS loan_id, member_id, loan_amnt, funded_amnt, term, int_rate, installment,
    issue_d, loan_status, purpose, title FROM keyed
