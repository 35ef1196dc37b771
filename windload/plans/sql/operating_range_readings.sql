SELECT turbine_id, site_code, date_time, lv_activepower_kw, wind_speed_ms, theoretical_power_curve_kwh,
       wind_direction, source_file, line_no, ingested_at
FROM scada_readings WHERE wind_speed_ms >= 3 AND wind_speed_ms <= 25 AND NOT isnan(wind_speed_ms)
