WITH keyed AS (
    SELECT *, sha256(concat_ws('||', emp_title, emp_length, home_ownership,
        CAST(TRY_CAST(annual_inc AS DECIMAL(18,2)) AS VARCHAR), zip_code, addr_state, grade, sub_grade,
        verification_status)) AS member_id
    FROM loan_records
)
SELECT member_id, count(*) AS total_count FROM keyed
GROUP BY member_id HAVING count(*) > 1 ORDER BY total_count DESC, member_id
