WITH rows AS (
  SELECT r.turbine_id, r.dt, CAST(date_trunc('month', r.dt) AS DATE) AS month, r.ingested_at, r.source_file, r.line_no,
         CASE WHEN isnan(r.lv_activepower_kw) THEN NULL
              ELSE least(greatest(r.lv_activepower_kw, 0.0), coalesce(t.rated_kw, 4000.0)) + 0 * r.lv_activepower_kw END AS kw
  FROM parsed_readings r LEFT JOIN turbines t USING (turbine_id)
  WHERE r.dt IS NOT NULL AND minute(r.dt) % 10 = 0
), now AS (
  SELECT * FROM rows QUALIFY row_number() OVER (PARTITION BY turbine_id, dt ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1
), closed AS (
  SELECT * FROM rows WHERE ingested_at <= month + INTERVAL 1 MONTH + INTERVAL 5 DAY
  QUALIFY row_number() OVER (PARTITION BY turbine_id, dt ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1
)
SELECT n.turbine_id, n.month, coalesce(sum(c.kw), 0) / 6 AS closed_kwh, coalesce(sum(n.kw), 0) / 6 AS current_kwh, count(*) AS n_current,
       count(*) FILTER (c.dt IS NULL) AS n_late, count(*) FILTER (c.dt IS NOT NULL AND c.kw IS DISTINCT FROM n.kw) AS n_corrected
FROM now n LEFT JOIN closed c ON c.turbine_id = n.turbine_id AND c.dt = n.dt
GROUP BY 1, 2
