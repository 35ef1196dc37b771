SELECT s.site_code, g.window_start, sum(g.lv_activepower_kw_hourly_sum) AS power_sum, sum(g.energy_kwh) AS energy_kwh,
       avg(g.wind_speed_ms_hourly_avg) AS mean_wind, count(*) AS n_turbines
FROM build_gold g JOIN turbines t USING (turbine_id) JOIN sites s ON s.site_id = t.site_id
GROUP BY 1, 2
