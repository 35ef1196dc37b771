SELECT g.turbine_id, g."timestamp", g.datetime, c.lv_activepower_kw, c.wind_speed_ms,
       c.theoretical_power_curve_kwh, c.wind_direction, c.turbine_id IS NULL AS is_gap
FROM turbine_time_grid g
LEFT JOIN current_readings c ON c.turbine_id = g.turbine_id AND CAST(epoch(c.datetime) AS BIGINT) = g."timestamp"
