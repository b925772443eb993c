-- Per older-system admission: notes left after each filter stage and whether a first-day document exists.
WITH n AS (
  SELECT row_number() OVER () AS seq, * FROM noteevents
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id, hadm_id, chartdate, charttime ORDER BY seq) AS rn FROM n
), dedup AS (
  SELECT * FROM ranked WHERE rn = 1
), adm AS (
  SELECT DISTINCT subject_id, hadm_id FROM admissions_iii
), loaded AS (
  SELECT subject_id, hadm_id, count(*) AS c FROM noteevents GROUP BY subject_id, hadm_id
), staged AS (
  SELECT subject_id, hadm_id, count(*) AS d,
         count(*) FILTER (WHERE iserror IS NULL) AS e,
         count(*) FILTER (WHERE iserror IS NULL AND category IN ('Physician ', 'Nursing', 'Nursing/other')) AS q,
         min(chartdate) FILTER (WHERE iserror IS NULL AND category IN ('Physician ', 'Nursing', 'Nursing/other')) AS f
  FROM dedup GROUP BY subject_id, hadm_id
)
SELECT a.subject_id AS PatientID, a.hadm_id AS AdmissionID,
       CAST(coalesce(l.c, 0) AS BIGINT) AS notes_loaded, CAST(coalesce(s.d, 0) AS BIGINT) AS notes_deduplicated,
       CAST(coalesce(s.e, 0) AS BIGINT) AS notes_no_error, CAST(coalesce(s.q, 0) AS BIGINT) AS notes_qualifying,
       s.f AS first_note_date, CAST(coalesce(s.q, 0) > 0 AS INTEGER) AS has_document
FROM adm a
LEFT JOIN loaded l ON l.subject_id = a.subject_id AND l.hadm_id = a.hadm_id
LEFT JOIN staged s ON s.subject_id = a.subject_id AND s.hadm_id = a.hadm_id
