WITH keyed AS (
    SELECT *, sha256(concat_ws('||', emp_title, emp_length, home_ownership,
        CAST(TRY_CAST(annual_inc AS DECIMAL(18,2)) AS VARCHAR), zip_code, addr_state, grade, sub_grade,
        verification_status)) AS member_id
    FROM loan_records
),
split_defaulters AS (
    SELECT member_id, delinq_2yrs, delinq_amnt, pub_rec, pub_rec_bankruptcies, inq_last_6mths,
        total_rec_late_fee, mths_since_last_delinq, mths_since_last_record
    FROM keyed
)
SELECT member_id, TRY_CAST(trunc(pub_rec) AS INTEGER) AS pub_rec,
    TRY_CAST(trunc(pub_rec_bankruptcies) AS INTEGER) AS pub_rec_bankruptcies, TRY_CAST(trunc(inq_last_6mths) AS INTEGER) AS inq_last_6mths
FROM split_defaulters WHERE COALESCE(pub_rec > 0 AND NOT isnan(pub_rec), false) OR COALESCE(pub_rec_bankruptcies > 0 AND NOT isnan(pub_rec_bankruptcies), false) OR COALESCE(inq_last_6mths > 0 AND NOT isnan(inq_last_6mths), false)
