WITH c AS (
  SELECT c.turbine_id, CAST(epoch(c.datetime) AS BIGINT) AS e, c.wind_speed_ms, c.theoretical_power_curve_kwh,
         CASE WHEN isnan(c.lv_activepower_kw) THEN NULL
              WHEN c.lv_activepower_kw < 0 THEN 0.0
              WHEN c.lv_activepower_kw > coalesce(t.rated_kw, 4000.0) THEN coalesce(t.rated_kw, 4000.0)
              ELSE c.lv_activepower_kw END AS p
  FROM current_readings c LEFT JOIN turbines t USING (turbine_id)
), f AS (
  SELECT *, (e % 600 = 0 AND wind_speed_ms BETWEEN 3 AND 25 AND NOT isnan(wind_speed_ms)
             AND theoretical_power_curve_kwh >= 100 AND NOT isnan(theoretical_power_curve_kwh) AND p IS NOT NULL) AS usable
  FROM c
), g AS (
  SELECT *, coalesce(usable AND p < 0.7 * theoretical_power_curve_kwh, false) AS curtailed FROM f
)
SELECT turbine_id, to_timestamp(e - (e % 3600)) AS window_start,
       count(*) FILTER (WHERE usable) AS n_usable, count(*) FILTER (WHERE curtailed) AS n_curtailed,
       sum(CASE WHEN curtailed THEN theoretical_power_curve_kwh - p END) AS lost_kw_sum,
       sum(CASE WHEN curtailed THEN theoretical_power_curve_kwh - p END) * (CAST(600 AS DOUBLE) / 3600) AS lost_energy_kwh
FROM g GROUP BY turbine_id, e - (e % 3600)
HAVING count(*) FILTER (WHERE curtailed) >= 3
