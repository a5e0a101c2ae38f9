SELECT entity, CAST(1 AS INTEGER) AS files, (SELECT count(*) FROM loan_records) AS row_count
FROM (VALUES ('customers'), ('loans'), ('repayments'), ('defaulters')) AS t(entity)
