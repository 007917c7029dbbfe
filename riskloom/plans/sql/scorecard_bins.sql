SELECT unnest(bins, max_depth := 2) FROM model_registry WHERE model_alias = 'challenger'
