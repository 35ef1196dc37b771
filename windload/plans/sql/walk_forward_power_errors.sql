WITH hours AS (
  SELECT turbine_id, CAST(date_trunc('month', window_start::TIMESTAMP) AS DATE) AS month, feature, label FROM train_test_split_hours
), lines AS (
  SELECT m.turbine_id, m.month, count(*) AS n_train,
         CASE WHEN min(h.feature) < max(h.feature) THEN regr_slope(h.label, h.feature) END AS slope,
         CASE WHEN min(h.feature) < max(h.feature) THEN regr_intercept(h.label, h.feature) END AS intercept
  FROM (SELECT DISTINCT turbine_id, month FROM hours) m JOIN hours h ON h.turbine_id = m.turbine_id AND h.month < m.month
  GROUP BY 1, 2
)
SELECT l.*, count(*) AS n_test, avg(label) AS label_mean, avg(intercept + slope * feature - label) AS bias,
       sqrt(avg((intercept + slope * feature - label) ** 2)) AS rmse
FROM lines l JOIN hours h ON h.turbine_id = l.turbine_id AND h.month = l.month
GROUP BY ALL
