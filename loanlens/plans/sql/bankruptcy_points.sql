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
SELECT e.member_id, e.pub_rec_bankruptcies, CASE
            WHEN e.pub_rec_bankruptcies = 0 THEN 800
            WHEN e.pub_rec_bankruptcies BETWEEN 1 AND 2 THEN 250
            WHEN e.pub_rec_bankruptcies BETWEEN 3 AND 5 THEN 100
            WHEN e.pub_rec_bankruptcies > 5 OR e.pub_rec_bankruptcies IS NULL THEN 100 END AS public_bankruptcies_pts FROM details e
