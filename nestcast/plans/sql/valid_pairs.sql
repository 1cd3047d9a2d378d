WITH pl AS (
    SELECT pair_id, series_id, model, ts, role,
           CASE WHEN isnan(y_true) THEN NULL ELSE y_true END AS y,
           CASE WHEN isnan(y_pred) THEN NULL ELSE y_pred END AS yp
    FROM prediction_log
)
SELECT pair_id, series_id, model, ts, role, y AS y_true, yp AS y_pred FROM pl WHERE y IS NOT NULL AND yp IS NOT NULL
