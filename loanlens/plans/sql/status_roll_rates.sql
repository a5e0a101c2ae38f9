WITH entries AS (
    SELECT loan_id, update_id, updated_at, lower(loan_status) AS status,
           CAST(date_trunc('month', updated_at) AS DATE) AS month
    FROM loan_updates
    WHERE loan_id IS NOT NULL
),
months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM entries
),
month_ends AS (
    SELECT m.month, e.loan_id, e.status
    FROM months m
    JOIN entries e ON e.month <= m.month
    QUALIFY row_number() OVER (PARTITION BY m.month, e.loan_id ORDER BY e.updated_at DESC, e.update_id DESC) = 1
),
moves AS (
    SELECT b.month, a.status AS from_status, b.status AS to_status, count(*) AS loans
    FROM month_ends a
    JOIN month_ends b ON a.loan_id = b.loan_id AND b.month = a.month + INTERVAL 1 MONTH
    GROUP BY ALL
)
SELECT month, from_status, to_status, loans,
       CAST(loans AS DOUBLE) / sum(loans) OVER (PARTITION BY month, from_status) AS rate
FROM moves
