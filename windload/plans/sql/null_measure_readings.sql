SELECT turbine_id, date_time, source_file, line_no, ingested_at, measure
FROM (
  SELECT *, unnest([
    CASE WHEN lv_activepower_kw IS NULL THEN 'lv_activepower_kw' END,
    CASE WHEN wind_speed_ms IS NULL THEN 'wind_speed_ms' END,
    CASE WHEN theoretical_power_curve_kwh IS NULL THEN 'theoretical_power_curve_kwh' END,
    CASE WHEN wind_direction IS NULL THEN 'wind_direction' END]) AS measure
  FROM scada_readings)
WHERE measure IS NOT NULL
