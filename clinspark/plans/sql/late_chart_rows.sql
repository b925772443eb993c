-- Stays with chart rows stored more than 24 hours after their chart time.
WITH r AS (
  SELECT stay_id, (epoch_us(storetime) - epoch_us(charttime)) / 3600000000.0 AS lag FROM chartevents
)
SELECT stay_id AS StayID, count(*) FILTER (WHERE lag > 24) AS late_rows, count(*) AS "rows", max(lag) AS max_lag_hours
FROM r GROUP BY stay_id HAVING count(*) FILTER (WHERE lag > 24) > 0
