SELECT id AS sk_id_curr, mart.pd AS pd_before, stress.pd AS pd_after,
    mart.segment AS segment_before, stress.segment AS segment_after
FROM champion_predictions AS mart JOIN champion_predictions AS stress USING (id)
WHERE mart.population = 'mart' AND stress.population = 'stress'
