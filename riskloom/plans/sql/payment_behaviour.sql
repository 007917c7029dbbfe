SELECT sk_id_curr, sk_id_prev, num_instalment_number, payment_diff, payment_ratio, dpd, dbd
FROM payment_values
