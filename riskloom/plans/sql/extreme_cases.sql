WITH labelled AS (
    SELECT id, calibrated_pd, max(calibrated_pd) OVER () AS highest, min(calibrated_pd) OVER () AS lowest
    FROM champion_predictions WHERE population = 'mart' AND id IN (SELECT sk_id_curr FROM application_train)
),
cases AS (
    SELECT * FROM (UNPIVOT labelled ON highest, lowest INTO NAME case_name VALUE extreme)
    WHERE abs(calibrated_pd - extreme) <= 1e-9 * extreme
    QUALIFY row_number() OVER (PARTITION BY case_name ORDER BY id) = 1
)
SELECT case_name, row_number() OVER (PARTITION BY case_name ORDER BY contribution < 0, strength)::INT AS reason_no,
    id AS sk_id_curr, calibrated_pd, feature, contribution, direction
FROM cases JOIN shapley_values USING (id)
WHERE population = 'mart' AND contribution <> 0 AND strength <= 6
