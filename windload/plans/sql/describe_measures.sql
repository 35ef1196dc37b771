SELECT turbine_id, measure,
       count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min, max(v) AS max
FROM (
  SELECT turbine_id, unnest(['lv_activepower_kw', 'wind_speed_ms', 'theoretical_power_curve_kwh', 'wind_direction']) AS measure,
         unnest([lv_activepower_kw, wind_speed_ms, theoretical_power_curve_kwh, wind_direction]) AS raw
  FROM scada_readings)
CROSS JOIN LATERAL (SELECT CASE WHEN isnan(raw) THEN NULL ELSE raw END AS v)
GROUP BY turbine_id, measure
