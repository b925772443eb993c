-- Admissions with their cleaned discharge text, all their codes and a split by patient.
WITH notes AS (
  SELECT subject_id, hadm_id, charttime, note_seq, note_id,
         replace(trim(regexp_replace(lower(regexp_replace(regexp_replace(coalesce(text, ''), '_{3,}', '', 'g'), '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}.,!?;]', '', 'g')), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), ' '), 'name unit no admission date discharge date date of birth ', '') AS text
  FROM discharge
), texts AS (
  SELECT subject_id, hadm_id, string_agg(text, ' ' ORDER BY charttime NULLS LAST, note_seq NULLS LAST, note_id NULLS LAST, text) AS text
  FROM notes WHERE text <> '' GROUP BY ALL
), codes AS (
  SELECT DISTINCT subject_id, hadm_id, 'd' AS kind, icd_version || ':' || icd_code AS code FROM diagnoses_icd
  UNION ALL
  SELECT DISTINCT subject_id, hadm_id, 'p', icd_version || ':' || icd_code FROM procedures_icd
), coded AS (
  SELECT subject_id, hadm_id,
         coalesce(list(code ORDER BY code) FILTER (kind = 'd' AND code IS NOT NULL), []) AS diagnoses,
         coalesce(list(code ORDER BY code) FILTER (kind = 'p' AND code IS NOT NULL), []) AS procedures
  FROM codes GROUP BY ALL
)
SELECT subject_id AS PatientID, hadm_id AS AdmissionID, text AS Text, diagnoses, procedures,
       CASE WHEN tenth < 8 THEN 'train' WHEN tenth = 8 THEN 'validation' ELSE 'test' END AS Split
FROM (SELECT *, CAST('0x' || md5(CAST(subject_id AS VARCHAR))[1:8] AS BIGINT) % 10 AS tenth FROM texts JOIN coded USING (subject_id, hadm_id))
