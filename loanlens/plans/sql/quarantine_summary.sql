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
SELECT file_name,
    CASE WHEN COALESCE(list_sum(list_transform(tokens, lambda t: length(t) + 1)), 0) <> length(line) + 1
         THEN 'unbalanced quotes'
         ELSE CAST(len(tokens) AS VARCHAR) || ' fields, expected 40' END AS reason,
    count(*) AS lines, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM tokenized
WHERE NOT (len(tokens) = 40 AND COALESCE(list_sum(list_transform(tokens, lambda t: length(t) + 1)), 0) = length(line) + 1)
GROUP BY 1, 2
