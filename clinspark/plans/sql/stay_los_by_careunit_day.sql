-- Length of stay by care unit and weekday, with interpolated quantiles.
SELECT first_careunit, isodow(intime)::INT AS weekday, count(*) AS stays, count(los) AS with_los, avg(los) AS mean_days, min(los) AS min_days,
       quantile_cont(los, 0.25) AS p25_days, quantile_cont(los, 0.5) AS p50_days, quantile_cont(los, 0.75) AS p75_days,
       quantile_cont(los, 0.9) AS p90_days, quantile_cont(los, 0.95) AS p95_days, max(los) AS max_days
FROM icustays GROUP BY ALL
