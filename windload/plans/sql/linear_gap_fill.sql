-- The clamped, gridded series with each missing measure on the line between
-- the nearest known values before and after it.
WITH d AS (
  SELECT g.turbine_id, g."timestamp",
         CASE WHEN isnan(c.lv_activepower_kw) THEN NULL
              WHEN c.lv_activepower_kw < 0 THEN 0.0
              WHEN c.lv_activepower_kw > coalesce(t.rated_kw, 4000.0) THEN coalesce(t.rated_kw, 4000.0)
              ELSE c.lv_activepower_kw END AS lv_activepower_kw,
         c.wind_speed_ms, c.theoretical_power_curve_kwh, c.wind_direction, c.turbine_id IS NULL AS is_gap
  FROM turbine_time_grid g
  LEFT JOIN current_readings c ON c.turbine_id = g.turbine_id AND CAST(epoch(c.datetime) AS BIGINT) = g."timestamp"
  LEFT JOIN turbines t ON t.turbine_id = g.turbine_id
), k AS (
  SELECT *,
         CASE WHEN lv_activepower_kw IS NULL OR isnan(lv_activepower_kw) THEN NULL ELSE {'t': "timestamp", 'v': lv_activepower_kw} END AS k_0,
         CASE WHEN wind_speed_ms IS NULL OR isnan(wind_speed_ms) THEN NULL ELSE {'t': "timestamp", 'v': wind_speed_ms} END AS k_1,
         CASE WHEN theoretical_power_curve_kwh IS NULL OR isnan(theoretical_power_curve_kwh) THEN NULL ELSE {'t': "timestamp", 'v': theoretical_power_curve_kwh} END AS k_2,
         CASE WHEN wind_direction IS NULL OR isnan(wind_direction) THEN NULL ELSE {'t': "timestamp", 'v': wind_direction} END AS k_3
  FROM d
), n AS (
  SELECT *,
         last_value(k_0 IGNORE NULLS) OVER wp AS p_0, first_value(k_0 IGNORE NULLS) OVER wn AS n_0,
         last_value(k_1 IGNORE NULLS) OVER wp AS p_1, first_value(k_1 IGNORE NULLS) OVER wn AS n_1,
         last_value(k_2 IGNORE NULLS) OVER wp AS p_2, first_value(k_2 IGNORE NULLS) OVER wn AS n_2,
         last_value(k_3 IGNORE NULLS) OVER wp AS p_3, first_value(k_3 IGNORE NULLS) OVER wn AS n_3
  FROM k
  WINDOW wp AS (PARTITION BY turbine_id ORDER BY "timestamp" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         wn AS (PARTITION BY turbine_id ORDER BY "timestamp" ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
)
SELECT turbine_id, "timestamp",
       CASE WHEN k_0 IS NOT NULL THEN lv_activepower_kw ELSE p_0.v + (n_0.v - p_0.v) * (("timestamp" - p_0.t) / (n_0.t - p_0.t)) END AS lv_activepower_kw,
       CASE WHEN k_1 IS NOT NULL THEN wind_speed_ms ELSE p_1.v + (n_1.v - p_1.v) * (("timestamp" - p_1.t) / (n_1.t - p_1.t)) END AS wind_speed_ms,
       CASE WHEN k_2 IS NOT NULL THEN theoretical_power_curve_kwh ELSE p_2.v + (n_2.v - p_2.v) * (("timestamp" - p_2.t) / (n_2.t - p_2.t)) END AS theoretical_power_curve_kwh,
       CASE WHEN k_3 IS NOT NULL THEN wind_direction ELSE p_3.v + (n_3.v - p_3.v) * (("timestamp" - p_3.t) / (n_3.t - p_3.t)) END AS wind_direction,
       is_gap
FROM n
