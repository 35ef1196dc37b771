SELECT turbine_id, source_file, line_no, ingested_at, date_time, dt AS datetime,
       CAST(epoch(dt) AS BIGINT) AS epoch
FROM parsed_readings
