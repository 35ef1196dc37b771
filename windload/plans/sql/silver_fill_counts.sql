WITH raw AS (
  SELECT turbine_id, count(*) AS n_raw, count(dt) AS n_parsed, count(DISTINCT dt) AS n_current
  FROM parsed_readings GROUP BY turbine_id
), s AS (
  SELECT turbine_id, count(*) AS n_slots, count(*) FILTER (WHERE is_gap) AS n_gaps FROM build_silver GROUP BY turbine_id
)
SELECT raw.turbine_id, n_raw, n_parsed, n_current, coalesce(n_slots, 0) AS n_slots, coalesce(n_gaps, 0) AS n_gaps,
       coalesce(n_slots, 0) - coalesce(n_gaps, 0) AS n_placed,
       n_current - (coalesce(n_slots, 0) - coalesce(n_gaps, 0)) AS n_unplaced
FROM raw LEFT JOIN s USING (turbine_id)
