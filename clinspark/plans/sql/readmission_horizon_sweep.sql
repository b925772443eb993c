-- Readmitted stays under horizons of 7, 14, 30, 60 and 90 days.
WITH joined AS (
  SELECT s.subject_id, s.stay_id, s.intime, s.outtime, p.dod
  FROM icustays s
  JOIN admissions a ON a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id
  JOIN patients p ON p.subject_id = s.subject_id
), seq AS (
  SELECT *, lead(stay_id) OVER w AS next_stay_id, lead(intime) OVER w AS next_intime
  FROM joined WINDOW w AS (PARTITION BY subject_id ORDER BY intime ASC NULLS LAST, stay_id ASC)
), gaps AS (
  SELECT next_stay_id,
         (epoch_us(next_intime) - epoch_us(outtime)) / 86400000000.0 AS dn,
         (epoch_us(dod) - epoch_us(outtime)) / 86400000000.0 AS dd
  FROM seq
), h AS (SELECT unnest([7, 14, 30, 60, 90]) AS horizon_days)
SELECT CAST(h.horizon_days AS INTEGER) AS horizon_days,
       CAST(count(*) AS BIGINT) AS stays,
       CAST(count(*) FILTER (WHERE (dn > 0 AND dn <= h.horizon_days)
            OR (next_stay_id IS NULL AND dd > 0 AND dd <= h.horizon_days)) AS BIGINT) AS readmitted,
       count(*) FILTER (WHERE (dn > 0 AND dn <= h.horizon_days)
            OR (next_stay_id IS NULL AND dd > 0 AND dd <= h.horizon_days)) / count(*) AS rate
FROM gaps CROSS JOIN h
GROUP BY h.horizon_days
