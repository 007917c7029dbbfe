SELECT feature, n_current, n_bins, psi, alert FROM mart_psi WHERE feature IN (SELECT feature FROM drift_baseline)
