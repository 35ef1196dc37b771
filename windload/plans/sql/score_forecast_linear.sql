SELECT o.site_id, t.turbine_id, o."timestamp", o.wind_speed_ms_hourly_avg, o.doc_id,
       m.intercept + m.slope * o.wind_speed_ms_hourly_avg AS prediction
FROM forecast_operating_hours o
JOIN turbines t ON t.site_id = o.site_id
JOIN linear_power_model m ON m.turbine_id = t.turbine_id
WHERE m.slope IS NOT NULL
