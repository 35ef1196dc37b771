WITH med AS (
  SELECT turbine_id,
         quantile_disc(lv_activepower_kw, 0.5) FILTER (WHERE NOT isnan(lv_activepower_kw)) AS m_p,
         quantile_disc(wind_speed_ms, 0.5) FILTER (WHERE NOT isnan(wind_speed_ms)) AS m_w,
         quantile_disc(theoretical_power_curve_kwh, 0.5) FILTER (WHERE NOT isnan(theoretical_power_curve_kwh)) AS m_t,
         quantile_disc(wind_direction, 0.5) FILTER (WHERE NOT isnan(wind_direction)) AS m_d
  FROM current_readings GROUP BY turbine_id
)
SELECT c.turbine_id, c.datetime,
       CASE WHEN c.lv_activepower_kw IS NULL OR isnan(c.lv_activepower_kw) THEN m.m_p ELSE c.lv_activepower_kw END AS lv_activepower_kw,
       CASE WHEN c.wind_speed_ms IS NULL OR isnan(c.wind_speed_ms) THEN m.m_w ELSE c.wind_speed_ms END AS wind_speed_ms,
       CASE WHEN c.theoretical_power_curve_kwh IS NULL OR isnan(c.theoretical_power_curve_kwh) THEN m.m_t ELSE c.theoretical_power_curve_kwh END AS theoretical_power_curve_kwh,
       CASE WHEN c.wind_direction IS NULL OR isnan(c.wind_direction) THEN m.m_d ELSE c.wind_direction END AS wind_direction
FROM current_readings c JOIN med m USING (turbine_id)
