-- Gold: per turbine and UTC clock hour of silver, summed power, mean wind,
-- slot count and energy (power sum times 600/3600).
SELECT turbine_id,
       to_timestamp(h) AS window_start,
       to_timestamp(h + 3600) AS window_end,
       sum(lv_activepower_kw) AS lv_activepower_kw_hourly_sum,
       avg(wind_speed_ms) AS wind_speed_ms_hourly_avg,
       count(*) AS n_readings,
       sum(lv_activepower_kw) * (CAST(600 AS DOUBLE) / 3600) AS energy_kwh
FROM (SELECT *, "timestamp" - ("timestamp" % 3600) AS h FROM build_silver)
GROUP BY turbine_id, h
