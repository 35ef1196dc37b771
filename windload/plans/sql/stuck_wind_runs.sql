WITH v AS (
  SELECT turbine_id, CAST(epoch(datetime) AS BIGINT) AS e, wind_speed_ms AS w
  FROM current_readings WHERE wind_speed_ms IS NOT NULL AND NOT isnan(wind_speed_ms)
), marked AS (
  SELECT *, CASE WHEN lag(e) OVER k = e - 600 AND lag(w) OVER k = w THEN 0 ELSE 1 END AS starts
  FROM v WINDOW k AS (PARTITION BY turbine_id ORDER BY e)
), runs AS (
  SELECT *, sum(starts) OVER (PARTITION BY turbine_id ORDER BY e) AS run FROM marked
)
SELECT turbine_id, min(e) AS run_start, max(e) AS run_end, count(*) AS n_readings, any_value(w) AS wind_speed_ms
FROM runs GROUP BY turbine_id, run HAVING count(*) >= 6
