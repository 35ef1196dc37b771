SELECT turbine_id, CAST(round(wind_speed_ms) AS BIGINT) AS bucket, count(*) AS n_readings
FROM scada_readings WHERE wind_speed_ms IS NOT NULL AND NOT isnan(wind_speed_ms)
GROUP BY 1, 2
