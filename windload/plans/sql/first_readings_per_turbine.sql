SELECT turbine_id, CAST(rank AS INTEGER) AS rank, datetime, lv_activepower_kw, wind_speed_ms,
       theoretical_power_curve_kwh, wind_direction
FROM (SELECT *, row_number() OVER (PARTITION BY turbine_id ORDER BY datetime) AS rank FROM current_readings)
WHERE rank <= 10
