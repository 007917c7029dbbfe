SELECT * EXCLUDE (position) FROM mart_psi WHERE drift_rank <= 20
