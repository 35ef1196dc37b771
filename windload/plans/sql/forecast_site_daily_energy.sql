SELECT site_id, CAST(to_timestamp("timestamp") AS DATE) AS day, sum(prediction) AS predicted_sum,
       sum(prediction) * (CAST(600 AS DOUBLE) / 3600) AS energy_kwh,
       count(DISTINCT turbine_id) AS n_turbines, count(DISTINCT "timestamp") AS n_hours
FROM score_forecast_linear GROUP BY 1, 2
