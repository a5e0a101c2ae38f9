SELECT delinq_2yrs, count(*) AS total FROM loan_records
GROUP BY delinq_2yrs ORDER BY total DESC, delinq_2yrs NULLS FIRST
