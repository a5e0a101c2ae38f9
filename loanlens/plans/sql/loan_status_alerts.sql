WITH badness(status, rank) AS (
    VALUES ('fully paid', 0), ('current', 0), ('in grace period', 1), ('late (16-30 days)', 2),
        ('late (31-120 days)', 3), ('charged off', 4)
),
entries AS (
    SELECT loan_id, updated_at, status
    FROM loan_updates LEFT JOIN badness ON status = lower(loan_status)
    WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id, updated_at ORDER BY update_id DESC) = 1
),
carried AS (
    SELECT loan_id, updated_at,
        coalesce(last_value(status IGNORE NULLS) OVER (PARTITION BY loan_id ORDER BY updated_at), 'current') AS status
    FROM entries
),
numbered AS (
    SELECT loan_id, updated_at, status, rank, row_number() OVER (PARTITION BY loan_id ORDER BY updated_at) AS n
    FROM carried JOIN badness USING (status)
)
SELECT c.loan_id, 'worse' AS alert, min(c.updated_at) AS alerted_at
FROM numbered a
JOIN numbered b ON b.loan_id = a.loan_id AND b.n = a.n + 1 AND b.rank > a.rank
JOIN numbered c ON c.loan_id = b.loan_id AND c.n = b.n + 1 AND c.rank > b.rank
GROUP BY c.loan_id
UNION ALL
SELECT loan_id, 'silent', min(updated_at + INTERVAL 60 DAY)
FROM numbered a
WHERE status NOT IN ('fully paid', 'charged off')
    AND updated_at + INTERVAL 60 DAY < (SELECT max(updated_at) FROM loan_updates)
    AND NOT EXISTS (SELECT 1 FROM numbered b WHERE b.loan_id = a.loan_id AND b.n = a.n + 1
                    AND b.updated_at <= a.updated_at + INTERVAL 60 DAY)
GROUP BY loan_id
