SELECT turbine_id, window_start, wind_speed_ms_hourly_avg AS feature, lv_activepower_kw_hourly_sum AS label,
       CASE WHEN CAST(('0x' || substr(md5('42|' || CAST(turbine_id AS VARCHAR) || '|' || CAST(CAST(epoch(window_start) AS BIGINT) AS VARCHAR)), 1, 8)) AS UBIGINT) % 100 < 75
            THEN 'train' ELSE 'test' END AS split
FROM build_gold
WHERE wind_speed_ms_hourly_avg IS NOT NULL AND NOT isnan(wind_speed_ms_hourly_avg)
  AND lv_activepower_kw_hourly_sum IS NOT NULL AND NOT isnan(lv_activepower_kw_hourly_sum)
