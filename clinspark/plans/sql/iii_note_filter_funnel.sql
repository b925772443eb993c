-- Bedside-note rows left after each filter stage.
WITH n AS (
  SELECT row_number() OVER () AS seq, * FROM noteevents
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id, hadm_id, chartdate, charttime ORDER BY seq) AS rn FROM n
), dedup AS (
  SELECT * FROM ranked WHERE rn = 1
)
SELECT 'loaded' AS stage, count(*) AS "rows" FROM noteevents
UNION ALL SELECT 'deduplicated', count(*) FROM dedup
UNION ALL SELECT 'no_error', count(*) FROM dedup WHERE iserror IS NULL
UNION ALL SELECT 'category', count(*) FROM dedup WHERE iserror IS NULL AND category IN ('Physician ', 'Nursing', 'Nursing/other')
UNION ALL SELECT 'with_admission', count(*) FROM dedup WHERE iserror IS NULL AND category IN ('Physician ', 'Nursing', 'Nursing/other') AND hadm_id IS NOT NULL
