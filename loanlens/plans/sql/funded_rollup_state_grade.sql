SELECT CASE grouping(addr_state, grade) WHEN 0 THEN 'state_grade' WHEN 1 THEN 'state' ELSE 'total' END AS level,
    addr_state, grade, count(*) AS loans,
    CAST(round(sum(CAST(funded_amnt AS DECIMAL(24,6))), 2) AS DECIMAL(28,2)) AS funded
FROM loan_records
WHERE funded_amnt IS NOT NULL AND NOT isnan(funded_amnt)
GROUP BY ROLLUP (addr_state, grade)
