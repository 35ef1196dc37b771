WITH dd AS (
  SELECT *, unnest(range(CAST(json_array_length(days) AS BIGINT))) AS day_index
  FROM forecast_days WHERE days IS NOT NULL
), hh AS (
  SELECT *, CASE WHEN json_type(json_extract(days, '$[' || day_index || ']'), '$.hours') = 'ARRAY'
                 THEN json_extract(json_extract(days, '$[' || day_index || ']'), '$.hours') END AS hours
  FROM dd
), h AS (
  SELECT *, unnest(range(CAST(json_array_length(hours) AS BIGINT))) AS hour_index FROM hh WHERE hours IS NOT NULL
)
SELECT doc_id, site_id, requested_at, CAST(day_index AS INTEGER) AS day_index, CAST(hour_index AS INTEGER) AS hour_index,
       TRY_CAST(json_extract(hours, '$[' || hour_index || '].datetimeEpoch') AS BIGINT) AS "timestamp",
       TRY_CAST(json_extract(hours, '$[' || hour_index || '].windspeed') AS DOUBLE) AS wind_speed_ms_hourly_avg
FROM h
