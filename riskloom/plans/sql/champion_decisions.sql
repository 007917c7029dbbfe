-- PD, score, segment and the names of the strongest reasons.
WITH reasons AS (
    SELECT population, id,
        coalesce(string_agg(feature, ',' ORDER BY strength) FILTER (contribution > 0), '') AS risk_up,
        coalesce(string_agg(feature, ',' ORDER BY strength) FILTER (contribution < 0), '') AS risk_down
    FROM shapley_values WHERE strength <= 3 GROUP BY ALL
)
SELECT population, id, pd, score, segment, risk_up, risk_down, model_version
FROM champion_predictions JOIN reasons USING (population, id)
