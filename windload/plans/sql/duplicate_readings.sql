SELECT turbine_id, dt AS datetime, count(*) AS n_rows,
       count(DISTINCT (lv_activepower_kw, wind_speed_ms, theoretical_power_curve_kwh, wind_direction)) AS n_versions,
       count(DISTINCT source_file) AS n_files,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM parsed_readings WHERE dt IS NOT NULL
GROUP BY turbine_id, dt HAVING count(*) >= 2
