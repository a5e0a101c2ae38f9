SELECT id AS loan_id, total_rec_prncp, total_rec_int, total_rec_late_fee, total_pymnt,
    last_pymnt_amnt, last_pymnt_d, next_pymnt_d
FROM loan_records
WHERE (total_rec_prncp IS NOT NULL AND NOT isnan(total_rec_prncp)) AND (total_rec_int IS NOT NULL AND NOT isnan(total_rec_int)) AND (total_rec_late_fee IS NOT NULL AND NOT isnan(total_rec_late_fee)) AND (total_pymnt IS NOT NULL AND NOT isnan(total_pymnt)) AND (last_pymnt_amnt IS NOT NULL AND NOT isnan(last_pymnt_amnt)) AND total_pymnt = 0 AND total_rec_prncp <> 0
