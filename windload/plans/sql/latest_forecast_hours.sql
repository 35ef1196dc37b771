WITH firsts AS (
  SELECT * FROM forecast_hours WHERE "timestamp" IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY site_id, "timestamp", doc_id ORDER BY day_index, hour_index) = 1
)
SELECT site_id, "timestamp", wind_speed_ms_hourly_avg, doc_id, requested_at, n_revisions
FROM (SELECT *, count(*) OVER (PARTITION BY site_id, "timestamp") AS n_revisions,
             row_number() OVER (PARTITION BY site_id, "timestamp" ORDER BY requested_at DESC, doc_id DESC) AS rn
      FROM firsts)
WHERE rn = 1
