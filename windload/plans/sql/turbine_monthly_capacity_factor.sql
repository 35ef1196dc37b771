SELECT g.turbine_id, CAST(date_trunc('month', g.window_start) AS DATE) AS month,
       sum(g.energy_kwh) AS energy_kwh, sum(g.n_readings) * (CAST(600 AS DOUBLE) / 3600) AS covered_hours,
       coalesce(any_value(t.rated_kw), 4000.0) AS rated_kw,
       sum(g.energy_kwh) / (coalesce(any_value(t.rated_kw), 4000.0) * (sum(g.n_readings) * (CAST(600 AS DOUBLE) / 3600))) AS capacity_factor
FROM build_gold g LEFT JOIN turbines t USING (turbine_id)
GROUP BY 1, 2
