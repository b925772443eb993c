-- Stays with chart rows charted before intime or after outtime.
WITH j AS (
  SELECT c.stay_id, c.charttime, s.intime, s.outtime FROM chartevents c JOIN icustays s ON s.stay_id = c.stay_id
)
SELECT stay_id AS StayID,
       count(*) FILTER (WHERE charttime < intime) AS before,
       count(*) FILTER (WHERE charttime > outtime) AS after,
       count(*) AS "rows"
FROM j GROUP BY stay_id
HAVING count(*) FILTER (WHERE charttime < intime) + count(*) FILTER (WHERE charttime > outtime) > 0
