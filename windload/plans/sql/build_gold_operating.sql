SELECT * FROM build_gold WHERE wind_speed_ms_hourly_avg BETWEEN 3 AND 25
