SELECT id AS loan_id, total_rec_prncp, total_rec_int, total_rec_late_fee, total_pymnt,
    last_pymnt_amnt, last_pymnt_d, next_pymnt_d FROM loan_records
