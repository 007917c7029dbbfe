SELECT sk_id_curr, is_train, decisions.* EXCLUDE (population, id)
FROM champion_decisions AS decisions JOIN application_features ON id = sk_id_curr
WHERE population = 'mart'
