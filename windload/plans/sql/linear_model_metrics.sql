SELECT turbine_id, count(*) AS n_test, avg(label) AS label_mean,
       sqrt(avg((label - prediction) * (label - prediction))) AS rmse,
       CASE WHEN var_pop(label) > 0
            THEN 1 - sum((label - prediction) * (label - prediction)) / (var_pop(label) * count(*)) END AS r2
FROM linear_test_predictions GROUP BY turbine_id
