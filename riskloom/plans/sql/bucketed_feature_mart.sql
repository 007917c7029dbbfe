SELECT * FROM build_feature_mart
