SELECT turbine_id, CAST(datetime AS DATE) AS day,
       count(*) FILTER (WHERE minute(datetime) % 10 = 0
                         AND lv_activepower_kw IS NOT NULL AND NOT isnan(lv_activepower_kw)
                         AND wind_speed_ms IS NOT NULL AND NOT isnan(wind_speed_ms)) AS n_valid,
       count(*) FILTER (WHERE minute(datetime) % 10 = 0
                         AND lv_activepower_kw IS NOT NULL AND NOT isnan(lv_activepower_kw)
                         AND wind_speed_ms IS NOT NULL AND NOT isnan(wind_speed_ms)) / 144.0 AS availability
FROM current_readings GROUP BY 1, 2
