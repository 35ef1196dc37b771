WITH fit AS (
  SELECT CASE WHEN var_pop(feature) > 0 THEN regr_slope(label, feature) END AS slope,
         CASE WHEN var_pop(feature) > 0 THEN regr_intercept(label, feature) END AS intercept,
         count(*) AS n_train
  FROM train_test_split_hours WHERE split = 'train'
), scored AS (
  SELECT s.label, f.intercept + f.slope * s.feature AS prediction
  FROM train_test_split_hours s CROSS JOIN fit f
  WHERE s.split = 'test' AND f.slope IS NOT NULL
)
SELECT f.slope, f.intercept, f.n_train, m.n_test, m.rmse, m.r2
FROM fit f CROSS JOIN (
  SELECT count(*) AS n_test, sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
         CASE WHEN var_pop(label) > 0 THEN 1 - sum((label - prediction) * (label - prediction)) / (var_pop(label) * count(*)) END AS r2
  FROM scored) m
