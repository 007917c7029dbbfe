SELECT sk_id_curr, model_name, pd,
    round_even(600 + 50 * log2((1 - p) / (50 * p)), 0)::INT AS score,
    CASE WHEN pd < 0.05 THEN 'low' WHEN pd < 0.15 THEN 'medium' WHEN pd >= 0.15 THEN 'high' END AS segment
FROM (SELECT *, if(pd IS NULL, NULL, least(greatest(pd, 1e-6), 1 - 1e-6)) AS p FROM candidate_scores)
