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
),
good AS (SELECT file_name FROM parsed WHERE ok),
dates AS (
    SELECT strptime(regexp_extract(file_name, '^accepted_([0-9]{8})_', 1), '%Y%m%d')::DATE AS business_date, file_name
    FROM (SELECT DISTINCT file_name FROM loan_file_lines)
)
SELECT d.business_date, count(DISTINCT d.file_name) AS files,
    CAST(COALESCE(sum(g.n), 0) AS BIGINT) AS good_lines
FROM dates d
LEFT JOIN (SELECT file_name, count(*) AS n FROM good GROUP BY file_name) g USING (file_name)
GROUP BY d.business_date
