SELECT 'size' AS section, 'rows' AS name, count(*)::DOUBLE AS value FROM build_feature_mart
UNION ALL SELECT 'size', unnest(['columns', 'features']), unnest([count(*), count(kind)]) FROM mart_columns
UNION ALL SELECT 'target', unnest(['n', 'positives', 'rate']), unnest([n, positives, rate]) FROM target_rate
UNION ALL SELECT 'sentinel', unnest(['count', 'share']), unnest(["count", share]) FROM sentinel_rate
UNION ALL SELECT 'missing', column_name, null_frac FROM mart_missingness WHERE missing_rank <= 20
UNION ALL SELECT 'correlation', feature, correlation FROM top_correlations
