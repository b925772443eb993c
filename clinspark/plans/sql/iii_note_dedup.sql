-- Bedside notes deduplicated on (subject, admission, date, time), first stored kept.
WITH n AS (
  SELECT row_number() OVER () AS seq, * FROM noteevents
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id, hadm_id, chartdate, charttime ORDER BY seq) AS rn FROM n
), dedup AS (
  SELECT * FROM ranked WHERE rn = 1
)
SELECT row_id, subject_id, hadm_id, chartdate, charttime, storetime, category, description, cgid, iserror, text FROM dedup
