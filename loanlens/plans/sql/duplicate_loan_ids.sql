SELECT id, sum(copies) AS listings, count(*) AS versions
FROM (SELECT COLUMNS(*), count(*) AS copies FROM loan_records GROUP BY ALL)
GROUP BY id HAVING sum(copies) > 1
