WITH c AS (
  SELECT c.turbine_id, c.wind_speed_ms, c.theoretical_power_curve_kwh,
         CASE WHEN isnan(c.lv_activepower_kw) THEN NULL
              WHEN c.lv_activepower_kw < 0 THEN 0.0
              WHEN c.lv_activepower_kw > coalesce(t.rated_kw, 4000.0) THEN coalesce(t.rated_kw, 4000.0)
              ELSE c.lv_activepower_kw END AS p
  FROM current_readings c LEFT JOIN turbines t USING (turbine_id)
)
SELECT turbine_id, CAST(floor(wind_speed_ms) AS BIGINT) AS wind_bin, count(*) AS n,
       avg(p) AS mean_actual, avg(theoretical_power_curve_kwh) AS mean_theoretical,
       CASE WHEN avg(theoretical_power_curve_kwh) = 0 THEN NULL
            ELSE avg(p) / avg(theoretical_power_curve_kwh) END AS ratio
FROM c
WHERE p IS NOT NULL AND wind_speed_ms IS NOT NULL AND NOT isnan(wind_speed_ms)
  AND theoretical_power_curve_kwh IS NOT NULL AND NOT isnan(theoretical_power_curve_kwh)
GROUP BY 1, 2
