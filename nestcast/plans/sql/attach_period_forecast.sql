WITH hc AS (SELECT DISTINCT series_id, ts, period_end, n FROM hourly_counts),
fc AS (SELECT DISTINCT series_id, ds, y, yhat FROM period_forecasts)
SELECT hc.series_id, hc.ts, hc.period_end, hc.n, fc.y AS pd_events_true, fc.yhat AS pd_events_pred
FROM hc LEFT JOIN fc ON fc.series_id = hc.series_id AND fc.ds = hc.period_end
