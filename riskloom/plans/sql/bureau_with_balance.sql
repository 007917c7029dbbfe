SELECT * FROM bureau LEFT JOIN bureau_balance_rollup USING (sk_id_bureau)
