SELECT * FROM latest_forecast_hours WHERE wind_speed_ms_hourly_avg BETWEEN 3 AND 25
