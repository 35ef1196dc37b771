WITH theo AS (
  SELECT turbine_id, to_timestamp("timestamp" - ("timestamp" % 3600)) AS window_start,
         sum(theoretical_power_curve_kwh) AS theoretical_sum
  FROM build_silver GROUP BY 1, 2
)
SELECT g.turbine_id, g.window_start, g.lv_activepower_kw_hourly_sum AS actual_sum, t.theoretical_sum,
       CASE WHEN m.slope IS NOT NULL THEN m.intercept + m.slope * g.wind_speed_ms_hourly_avg END AS predicted_sum,
       g.lv_activepower_kw_hourly_sum - t.theoretical_sum AS actual_minus_theoretical,
       CASE WHEN m.slope IS NOT NULL THEN m.intercept + m.slope * g.wind_speed_ms_hourly_avg END - g.lv_activepower_kw_hourly_sum AS predicted_minus_actual,
       CASE WHEN t.theoretical_sum = 0 THEN NULL ELSE g.lv_activepower_kw_hourly_sum / t.theoretical_sum END AS actual_to_theoretical
FROM build_gold g
LEFT JOIN theo t ON t.turbine_id = g.turbine_id AND t.window_start = g.window_start
LEFT JOIN linear_power_model m ON m.turbine_id = g.turbine_id
