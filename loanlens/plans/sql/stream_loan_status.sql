SELECT loan_id, update_id, updated_at, loan_status, total_pymnt, total_rec_prncp, total_rec_int,
       total_rec_late_fee, last_pymnt_d, last_pymnt_amnt, next_pymnt_d
FROM loan_updates
WHERE loan_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY loan_id ORDER BY updated_at DESC, update_id DESC) = 1
