SELECT form.segment AS form_segment, mart.segment AS full_segment, count(*) AS n,
    avg(form.pd) AS mean_form_pd, avg(mart.pd) AS mean_full_pd, avg(abs(form.pd - mart.pd)) AS mean_abs_gap
FROM champion_predictions AS form JOIN champion_predictions AS mart USING (id)
WHERE form.population = 'form' AND mart.population = 'mart'
GROUP BY ALL
