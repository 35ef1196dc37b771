SELECT turbine_id, min("timestamp") AS gap_start, max("timestamp") AS gap_end,
       CAST((max("timestamp") - min("timestamp")) / 600 + 1 AS BIGINT) AS n_slots
FROM (
  SELECT turbine_id, "timestamp",
         "timestamp" - 600 * row_number() OVER (PARTITION BY turbine_id ORDER BY "timestamp") AS grp
  FROM densify_readings WHERE is_gap)
GROUP BY turbine_id, grp
