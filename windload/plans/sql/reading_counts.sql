SELECT p.turbine_id,
       count(*) AS n_rows,
       count(*) FILTER (WHERE p.date_time IS NULL) AS n_null_time,
       count(*) FILTER (WHERE p.date_time IS NOT NULL AND p.dt IS NULL) AS n_bad_time,
       count(*) FILTER (WHERE p.dt IS NOT NULL AND minute(p.dt) % 10 <> 0) AS n_off_grid,
       count(p.dt) - count(DISTINCT p.dt) AS n_repeats,
       count(*) FILTER (WHERE p.lv_activepower_kw < 0 AND NOT isnan(p.lv_activepower_kw)) AS n_negative,
       count(*) FILTER (WHERE p.lv_activepower_kw > coalesce(t.rated_kw, 4000.0) AND NOT isnan(p.lv_activepower_kw)) AS n_over_rated,
       bool_or(t.turbine_id IS NOT NULL) AS is_registered
FROM parsed_readings p LEFT JOIN turbines t USING (turbine_id)
GROUP BY p.turbine_id
