SELECT file_name, business_date, deliveries, first_delivered_at, last_delivered_at,
    CAST(floor(epoch(first_delivered_at - CAST(business_date AS TIMESTAMP)) / 86400) AS INTEGER) AS delay_days,
    floor(epoch(first_delivered_at - CAST(business_date AS TIMESTAMP)) / 86400) > 1 AS late
FROM (
    SELECT file_name, strptime(regexp_extract(file_name, '^accepted_([0-9]{8})_', 1), '%Y%m%d')::DATE AS business_date,
        count(DISTINCT delivered_at) AS deliveries, min(delivered_at) AS first_delivered_at,
        max(delivered_at) AS last_delivered_at
    FROM loan_file_lines GROUP BY file_name
)
