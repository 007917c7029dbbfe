-- The champion's PDs, raw and mapped through its calibrator.
WITH knots AS (SELECT unnest(calibrator, max_depth := 2) FROM model_registry WHERE model_alias = 'champion'),
raw AS (SELECT * FROM tree_predictions WHERE model_alias = 'champion')
SELECT raw.*,
    coalesce(
        below.calibrated_pd
            + (above.calibrated_pd - below.calibrated_pd) * (pd - below.raw_pd) / (above.raw_pd - below.raw_pd),
        below.calibrated_pd, above.calibrated_pd) AS calibrated_pd
FROM raw ASOF LEFT JOIN knots AS below ON pd >= below.raw_pd ASOF LEFT JOIN knots AS above ON pd < above.raw_pd
