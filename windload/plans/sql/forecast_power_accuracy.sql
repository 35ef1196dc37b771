WITH speeds AS (
  SELECT *, wind_speed_ms_hourly_avg * CASE unit_group WHEN 'metric' THEN 1 / 3.6::DOUBLE WHEN 'us' THEN 0.44704::DOUBLE END AS speed
  FROM forecast_documents_hours WHERE "timestamp" >= epoch(requested_at)
), farm AS (
  SELECT s.doc_id, s.site_id, s."timestamp", s.requested_at,
         sum(m.intercept + m.slope * s.speed) AS predicted, sum(g.lv_activepower_kw_hourly_sum) AS actual
  FROM speeds s JOIN turbines t ON t.site_id = s.site_id JOIN linear_power_model m ON m.turbine_id = t.turbine_id AND m.slope IS NOT NULL
  JOIN build_gold g ON g.turbine_id = t.turbine_id AND epoch(g.window_start) = s."timestamp"
  WHERE s.speed BETWEEN 3 AND 25
  GROUP BY ALL
)
SELECT site_id, CAST(floor(("timestamp" - epoch(requested_at)) / 86400) AS INTEGER) AS lead_day, count(*) AS n, avg(actual) AS actual_mean,
       avg(predicted - actual) AS bias, avg(abs(predicted - actual)) AS mae, sqrt(avg((predicted - actual) ** 2)) AS rmse
FROM farm GROUP BY 1, 2
