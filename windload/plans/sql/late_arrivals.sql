SELECT turbine_id, dt AS datetime, ingested_at, source_file, line_no,
       CAST(floor((epoch_us(ingested_at) - epoch_us(dt)) / 1000000) AS BIGINT) AS lateness_s
FROM parsed_readings
WHERE dt IS NOT NULL AND epoch_us(ingested_at) - epoch_us(dt) > CAST(129600 AS BIGINT) * 1000000
