SELECT turbine_id, CAST(floor(wind_speed_ms_hourly_avg / 1) AS BIGINT) AS wind_cell,
       CAST(floor(lv_activepower_kw_hourly_sum / 1000) AS BIGINT) AS power_cell,
       count(*) AS n, avg(lv_activepower_kw_hourly_sum) AS mean_power
FROM build_gold
WHERE wind_speed_ms_hourly_avg IS NOT NULL AND NOT isnan(wind_speed_ms_hourly_avg)
  AND lv_activepower_kw_hourly_sum IS NOT NULL AND NOT isnan(lv_activepower_kw_hourly_sum)
GROUP BY 1, 2, 3
