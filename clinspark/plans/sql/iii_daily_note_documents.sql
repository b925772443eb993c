-- One cleaned bedside-note document per admission day.
WITH n AS (
  SELECT row_number() OVER () AS seq, * FROM noteevents
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id, hadm_id, chartdate, charttime ORDER BY seq) AS rn FROM n
), dedup AS (
  SELECT * FROM ranked WHERE rn = 1
), q AS (
  SELECT * FROM dedup WHERE iserror IS NULL AND category IN ('Physician ', 'Nursing', 'Nursing/other') AND hadm_id IS NOT NULL
), qd AS (SELECT * FROM q), blocks AS (
  SELECT subject_id, hadm_id, chartdate,
         CASE category WHEN 'Physician ' THEN 1 WHEN 'Nursing' THEN 2 ELSE 3 END AS rk,
         'Notes of type `' || trim(category) || '`:' || chr(10) ||
           coalesce(string_agg(text, chr(10) ORDER BY charttime NULLS LAST, seq), '') AS block
  FROM qd GROUP BY subject_id, hadm_id, chartdate, category
), docs AS (
  SELECT subject_id, hadm_id, chartdate, string_agg(block, chr(10) ORDER BY rk) AS doc
  FROM blocks GROUP BY subject_id, hadm_id, chartdate
), notes_out AS (
  SELECT subject_id AS PatientID, hadm_id AS AdmissionID, chartdate AS RecordDate, replace(trim(regexp_replace(lower(regexp_replace(regexp_replace(coalesce(doc, ''), '_{3,}', '', 'g'), '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}.,!?;]', '', 'g')), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), ' '), 'name unit no admission date discharge date date of birth ', '') AS Text FROM docs
)
SELECT * FROM notes_out
