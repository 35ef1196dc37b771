SELECT p.turbine_id, p.source_file, p.line_no, p.ingested_at, p.date_time, p.dt AS datetime,
       CASE WHEN p.date_time IS NULL THEN 'null_time'
            WHEN p.dt IS NULL THEN 'bad_time'
            WHEN minute(p.dt) % 10 <> 0 THEN 'off_grid'
            WHEN t.turbine_id IS NULL THEN 'unknown_turbine' END AS reason
FROM parsed_readings p LEFT JOIN turbines t USING (turbine_id)
