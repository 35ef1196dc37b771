SELECT turbine_id, datetime, lv_activepower_kw, wind_speed_ms, theoretical_power_curve_kwh, wind_direction
FROM current_readings ORDER BY turbine_id, datetime
