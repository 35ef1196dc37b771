WITH c AS (
  SELECT c.turbine_id, floor(c.wind_speed_ms / 0.5) * 0.5 AS wind_bin,
         CASE WHEN isnan(c.lv_activepower_kw) THEN NULL
              WHEN c.lv_activepower_kw < 0 THEN 0.0
              WHEN c.lv_activepower_kw > coalesce(t.rated_kw, 4000.0) THEN coalesce(t.rated_kw, 4000.0)
              ELSE c.lv_activepower_kw END AS p
  FROM current_readings c LEFT JOIN turbines t USING (turbine_id)
  WHERE c.wind_speed_ms BETWEEN 3 AND 25 AND NOT isnan(c.wind_speed_ms)
)
SELECT turbine_id, wind_bin, count(*) AS n, quantile_disc(p, 0.25) AS q1, quantile_disc(p, 0.5) AS median_power,
       quantile_disc(p, 0.75) AS q3, avg(p) AS mean_power
FROM c WHERE p IS NOT NULL GROUP BY 1, 2
