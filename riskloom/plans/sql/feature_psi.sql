SELECT * EXCLUDE (position, drift_rank) FROM mart_psi
WHERE position < (SELECT position FROM mart_columns WHERE feature = 'is_train')
