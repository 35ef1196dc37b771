SELECT turbine_id,
       CASE WHEN var_pop(feature) > 0 THEN regr_slope(label, feature) END AS slope,
       CASE WHEN var_pop(feature) > 0 THEN regr_intercept(label, feature) END AS intercept,
       count(*) AS n_train
FROM train_test_split_hours WHERE split = 'train'
GROUP BY turbine_id
