SELECT turbine_id, CAST(floor(wind_speed_ms / 1) AS BIGINT) AS wind_cell,
       CAST(floor(lv_activepower_kw / 250) AS BIGINT) AS power_cell,
       count(*) AS n, avg(lv_activepower_kw) AS mean_power
FROM current_readings
WHERE wind_speed_ms IS NOT NULL AND NOT isnan(wind_speed_ms)
  AND lv_activepower_kw IS NOT NULL AND NOT isnan(lv_activepower_kw)
GROUP BY 1, 2, 3
