SELECT *
FROM application_features
LEFT JOIN bureau_rollup USING (sk_id_curr)
LEFT JOIN previous_rollup USING (sk_id_curr)
LEFT JOIN installments_rollup USING (sk_id_curr)
LEFT JOIN pos_rollup USING (sk_id_curr)
LEFT JOIN card_rollup USING (sk_id_curr)
