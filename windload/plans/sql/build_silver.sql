-- Silver: current readings, power clamped to [0, rating], on a 600 s grid from
-- the first reading to below the last, gaps marked, missing measures set to
-- the turbine's lower median over its slots.
WITH parsed AS (
  SELECT *,
         CASE WHEN regexp_matches(date_time, '^[0-9]{2} [0-9]{2} [0-9]{4} [0-9]{2}:[0-9]{2}$')
              THEN try_strptime(date_time, '%d %m %Y %H:%M') END AS dt
  FROM scada_readings
), cur AS (
  SELECT * FROM parsed WHERE dt IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY turbine_id, dt
                             ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1
), clamped AS (
  SELECT c.turbine_id, epoch(c.dt)::BIGINT AS ts,
         CASE WHEN isnan(c.lv_activepower_kw) THEN NULL
              WHEN c.lv_activepower_kw < 0 THEN 0.0
              WHEN c.lv_activepower_kw > coalesce(t.rated_kw, 4000.0) THEN coalesce(t.rated_kw, 4000.0)
              ELSE c.lv_activepower_kw END AS lv_activepower_kw,
         c.wind_speed_ms, c.theoretical_power_curve_kwh, c.wind_direction
  FROM cur c LEFT JOIN turbines t USING (turbine_id)
), bounds AS (
  SELECT turbine_id, min(ts) AS lo, max(ts) AS hi FROM clamped GROUP BY turbine_id
), grid AS (
  SELECT turbine_id, unnest(range(lo, hi, 600)) AS ts FROM bounds
), dense AS (
  SELECT g.turbine_id, g.ts, c.lv_activepower_kw, c.wind_speed_ms, c.theoretical_power_curve_kwh,
         c.wind_direction, c.turbine_id IS NULL AS is_gap
  FROM grid g LEFT JOIN clamped c ON g.turbine_id = c.turbine_id AND g.ts = c.ts
), med AS (
  SELECT turbine_id,
         quantile_disc(lv_activepower_kw, 0.5) FILTER (WHERE NOT isnan(lv_activepower_kw)) AS m_p,
         quantile_disc(wind_speed_ms, 0.5) FILTER (WHERE NOT isnan(wind_speed_ms)) AS m_w,
         quantile_disc(theoretical_power_curve_kwh, 0.5) FILTER (WHERE NOT isnan(theoretical_power_curve_kwh)) AS m_t,
         quantile_disc(wind_direction, 0.5) FILTER (WHERE NOT isnan(wind_direction)) AS m_d
  FROM dense GROUP BY turbine_id
)
SELECT d.turbine_id, d.ts AS "timestamp", to_timestamp(d.ts) AS datetime,
       CASE WHEN d.lv_activepower_kw IS NULL OR isnan(d.lv_activepower_kw) THEN m.m_p ELSE d.lv_activepower_kw END AS lv_activepower_kw,
       CASE WHEN d.wind_speed_ms IS NULL OR isnan(d.wind_speed_ms) THEN m.m_w ELSE d.wind_speed_ms END AS wind_speed_ms,
       CASE WHEN d.theoretical_power_curve_kwh IS NULL OR isnan(d.theoretical_power_curve_kwh) THEN m.m_t ELSE d.theoretical_power_curve_kwh END AS theoretical_power_curve_kwh,
       CASE WHEN d.wind_direction IS NULL OR isnan(d.wind_direction) THEN m.m_d ELSE d.wind_direction END AS wind_direction,
       d.is_gap
FROM dense d JOIN med m USING (turbine_id)
