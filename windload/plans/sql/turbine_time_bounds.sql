SELECT turbine_id, CAST(min(epoch(dt)) AS BIGINT) AS first_epoch, CAST(max(epoch(dt)) AS BIGINT) AS last_epoch,
       count(*) AS n_parsed
FROM parsed_readings WHERE dt IS NOT NULL GROUP BY turbine_id
