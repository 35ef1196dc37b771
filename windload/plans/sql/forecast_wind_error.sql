WITH obs AS (
  SELECT t.site_id, CAST(epoch(g.window_start) AS BIGINT) AS ts, avg(g.wind_speed_ms_hourly_avg) AS observed,
         count(*) AS n_turbines
  FROM build_gold g JOIN turbines t USING (turbine_id)
  GROUP BY 1, 2
)
SELECT l.site_id, l."timestamp", l.wind_speed_ms_hourly_avg AS forecast, o.observed,
       l.wind_speed_ms_hourly_avg - o.observed AS error, o.n_turbines
FROM latest_forecast_hours l JOIN obs o ON o.site_id = l.site_id AND o.ts = l."timestamp"
WHERE l.wind_speed_ms_hourly_avg IS NOT NULL
