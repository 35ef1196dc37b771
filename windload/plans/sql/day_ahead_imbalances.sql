WITH produced AS (
  SELECT t.site_id, g.turbine_id, epoch(g.window_start)::BIGINT AS "timestamp", g.energy_kwh, m.slope, m.intercept, coalesce(t.rated_kw, 4000) AS rated_kw,
         CAST(timezone(s.timezone, g.window_start::TIMESTAMPTZ) AS DATE) AS local_day, s.timezone
  FROM build_gold g JOIN turbines t USING (turbine_id) JOIN linear_power_model m USING (turbine_id) JOIN sites s USING (site_id)
  WHERE m.slope IS NOT NULL
), listed AS (
  SELECT h.*, h.wind_speed_ms_hourly_avg * CASE d.unit_group WHEN 'metric' THEN 1 / 3.6::DOUBLE WHEN 'us' THEN 0.44704::DOUBLE END AS speed
  FROM forecast_hours h JOIN (SELECT DISTINCT doc_id, unit_group FROM forecast_docs) d USING (doc_id)
), speeds AS (
  SELECT p.site_id, p."timestamp", l.speed
  FROM (SELECT DISTINCT site_id, "timestamp", timezone(timezone, local_day::TIMESTAMP) AS began FROM produced) p
  JOIN listed l ON l.site_id = p.site_id AND l."timestamp" = p."timestamp" AND l.speed IS NOT NULL AND epoch(l.requested_at) < epoch(p.began)
  QUALIFY row_number() OVER (PARTITION BY p.site_id, p."timestamp" ORDER BY l.requested_at DESC, l.doc_id DESC, l.day_index, l.hour_index) = 1
), hours AS (
  SELECT site_id, local_day, "timestamp", sum(energy_kwh) AS actual,
         sum(CASE WHEN speed BETWEEN 3 AND 25 THEN least(greatest((intercept + slope * speed) / 6, 0), rated_kw) WHEN speed IS NOT NULL THEN 0 END) AS scheduled
  FROM produced LEFT JOIN speeds USING (site_id, "timestamp")
  GROUP BY ALL
)
SELECT site_id, local_day, count(*) AS n_hours, sum(actual) AS energy_kwh, count(scheduled) AS n_scheduled, sum(scheduled) AS scheduled_kwh,
       sum(CASE WHEN scheduled IS NOT NULL THEN greatest(scheduled - actual, 0) END) AS shortfall_kwh,
       sum(CASE WHEN scheduled IS NOT NULL THEN greatest(actual - scheduled, 0) END) AS surplus_kwh
FROM hours GROUP BY 1, 2
