WITH speeds AS (
  SELECT *, CAST(floor(("timestamp" - epoch(requested_at)) / 86400) AS INTEGER) AS lead_day,
         wind_speed_ms_hourly_avg * CASE unit_group WHEN 'metric' THEN 1 / 3.6::DOUBLE WHEN 'us' THEN 0.44704::DOUBLE END AS speed
  FROM forecast_documents_hours WHERE "timestamp" >= epoch(requested_at)
), lines AS (
  SELECT t.turbine_id, t.site_id, coalesce(t.rated_kw, 4000) AS rated_kw, m.slope, m.intercept
  FROM turbines t JOIN linear_power_model m USING (turbine_id) WHERE m.slope IS NOT NULL
), errors AS (
  SELECT s.lead_day, s."timestamp" + 3600 AS ended,
         sum(g.lv_activepower_kw_hourly_sum - l.intercept - l.slope * s.speed) / 6 / sum(l.rated_kw) AS error
  FROM speeds s JOIN lines l USING (site_id) JOIN build_gold g ON g.turbine_id = l.turbine_id AND epoch(g.window_start) = s."timestamp"
  WHERE s.speed BETWEEN 3 AND 25
  GROUP BY s.doc_id, s.site_id, s."timestamp", s.lead_day HAVING sum(l.rated_kw) > 0
), newest AS (
  SELECT DISTINCT site_id, doc_id, requested_at FROM forecast_hours
  QUALIFY rank() OVER (PARTITION BY site_id ORDER BY requested_at DESC, doc_id DESC) = 1
), expected AS (
  SELECT s.site_id, s."timestamp", s.doc_id, s.lead_day, epoch(n.requested_at) AS known_by,
         sum(l.intercept + l.slope * s.speed) / 6 AS expected_kwh, sum(l.rated_kw) AS capacity_kw
  FROM speeds s JOIN newest n USING (site_id, doc_id) JOIN lines l USING (site_id)
  WHERE s.speed BETWEEN 3 AND 25
  GROUP BY ALL
), bounds AS (
  SELECT known_by, a.lead_day, count(*) AS n_errors, quantile_disc(error, 0.1) AS low, quantile_disc(error, 0.9) AS high
  FROM (SELECT DISTINCT known_by, lead_day FROM expected) a JOIN errors e ON e.lead_day = a.lead_day AND e.ended <= a.known_by
  GROUP BY ALL
)
SELECT site_id, "timestamp", doc_id, lead_day, expected_kwh, capacity_kw, coalesce(n_errors, 0) AS n_errors,
       expected_kwh + low * capacity_kw AS low_kwh, expected_kwh + high * capacity_kw AS high_kwh
FROM expected LEFT JOIN bounds USING (known_by, lead_day)
