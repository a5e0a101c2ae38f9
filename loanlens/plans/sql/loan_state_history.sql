WITH entries AS (
    SELECT loan_id, updated_at, [loan_status, total_pymnt::VARCHAR, total_rec_prncp::VARCHAR, total_rec_int::VARCHAR,
            total_rec_late_fee::VARCHAR, last_pymnt_d, last_pymnt_amnt::VARCHAR, next_pymnt_d] AS state,
        loan_status, total_pymnt, total_rec_prncp, total_rec_int, total_rec_late_fee, last_pymnt_d, last_pymnt_amnt, next_pymnt_d
    FROM loan_updates
    WHERE loan_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY loan_id, updated_at ORDER BY update_id DESC) = 1
),
begun AS (
    SELECT * FROM entries
    QUALIFY lag(state) OVER (PARTITION BY loan_id ORDER BY updated_at) IS DISTINCT FROM state
)
SELECT loan_id, updated_at AS valid_from, lead(updated_at) OVER (PARTITION BY loan_id ORDER BY updated_at) AS valid_to,
    loan_status, total_pymnt, total_rec_prncp, total_rec_int, total_rec_late_fee, last_pymnt_d, last_pymnt_amnt, next_pymnt_d
FROM begun
