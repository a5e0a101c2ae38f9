WITH latest AS (
    SELECT file_name, max(delivered_at) AS delivered_at FROM loan_file_lines GROUP BY file_name
),
current_lines AS (
    SELECT DISTINCT f.file_name, f.line_no, f.line, f.delivered_at
    FROM loan_file_lines f JOIN latest USING (file_name, delivered_at)
),
tokenized AS (
    SELECT file_name, line_no, line, delivered_at,
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,"]*)', 1) AS tokens
    FROM current_lines
    WHERE line_no > 1 AND trim(line) <> ''
),
parsed AS (
    SELECT file_name, line_no, delivered_at,
        list_transform(tokens, lambda t: CASE WHEN starts_with(t, '"') THEN replace(t[2:length(t) - 1], '""', '"')
                                          WHEN t = '' THEN NULL ELSE t END) AS fields,
        len(tokens) = 40 AND COALESCE(list_sum(list_transform(tokens, lambda t: length(t) + 1)), 0) = length(line) + 1 AS ok
    FROM tokenized
)
SELECT file_name, line_no,
        fields[1] AS "id",
        TRY_CAST(fields[2] AS DOUBLE) AS loan_amnt,
        TRY_CAST(fields[3] AS DOUBLE) AS funded_amnt,
        fields[4] AS "term",
        TRY_CAST(fields[5] AS DOUBLE) AS int_rate,
        TRY_CAST(fields[6] AS DOUBLE) AS installment,
        fields[7] AS "grade",
        fields[8] AS "sub_grade",
        fields[9] AS "emp_title",
        fields[10] AS "emp_length",
        fields[11] AS "home_ownership",
        TRY_CAST(fields[12] AS DOUBLE) AS annual_inc,
        fields[13] AS "verification_status",
        fields[14] AS "issue_d",
        fields[15] AS "loan_status",
        fields[16] AS "desc",
        fields[17] AS "purpose",
        fields[18] AS "title",
        fields[19] AS "zip_code",
        fields[20] AS "addr_state",
        TRY_CAST(fields[21] AS DOUBLE) AS delinq_2yrs,
        TRY_CAST(fields[22] AS DOUBLE) AS inq_last_6mths,
        TRY_CAST(fields[23] AS DOUBLE) AS mths_since_last_delinq,
        TRY_CAST(fields[24] AS DOUBLE) AS mths_since_last_record,
        TRY_CAST(fields[25] AS DOUBLE) AS pub_rec,
        TRY_CAST(fields[26] AS DOUBLE) AS total_pymnt,
        TRY_CAST(fields[27] AS DOUBLE) AS total_rec_prncp,
        TRY_CAST(fields[28] AS DOUBLE) AS total_rec_int,
        TRY_CAST(fields[29] AS DOUBLE) AS total_rec_late_fee,
        fields[30] AS "last_pymnt_d",
        TRY_CAST(fields[31] AS DOUBLE) AS last_pymnt_amnt,
        fields[32] AS "next_pymnt_d",
        TRY_CAST(fields[33] AS DOUBLE) AS policy_code,
        fields[34] AS "application_type",
        TRY_CAST(fields[35] AS DOUBLE) AS annual_inc_joint,
        fields[36] AS "verification_status_joint",
        TRY_CAST(fields[37] AS DOUBLE) AS tot_hi_cred_lim,
        TRY_CAST(fields[38] AS DOUBLE) AS delinq_amnt,
        TRY_CAST(fields[39] AS DOUBLE) AS pub_rec_bankruptcies,
        fields[40] AS "initial_list_status"
FROM parsed WHERE ok
