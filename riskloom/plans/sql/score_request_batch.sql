SELECT id AS request_id, * EXCLUDE (population, id) FROM champion_decisions WHERE population = 'request'
