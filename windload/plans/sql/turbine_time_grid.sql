SELECT turbine_id, ts AS "timestamp", to_timestamp(ts) AS datetime
FROM (SELECT turbine_id, unnest(range(first_epoch, last_epoch, 600)) AS ts FROM turbine_time_bounds)
