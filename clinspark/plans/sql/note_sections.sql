-- Headed sections of discharge notes, from one row per line.
WITH lines AS (
  SELECT note_id, subject_id, hadm_id, unnest(string_split_regex(text, '\r\n|\r|\n')) AS line, unnest(range(len(string_split_regex(text, '\r\n|\r|\n')))) AS place
  FROM discharge WHERE text IS NOT NULL
), marked AS (
  SELECT *, regexp_matches(line, '^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*\p{L}[\p{L}\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*:[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]*$') AS heading
  FROM lines
), numbered AS (
  SELECT *, CAST(count(*) FILTER (heading) OVER (PARTITION BY note_id ORDER BY place) AS INTEGER) AS section
  FROM marked
), sections AS (
  SELECT note_id, subject_id, hadm_id, section, coalesce(max(line) FILTER (heading), '') AS heading, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT heading), '') AS text
  FROM numbered GROUP BY ALL
  UNION ALL
  -- Notes that begin with a heading have an empty section before it.
  SELECT note_id, subject_id, hadm_id, 0, '', '' FROM marked WHERE place = 0 AND heading
)
SELECT note_id, subject_id AS PatientID, hadm_id AS AdmissionID, section AS SectionIndex,
       lower(trim(regexp_replace(replace(heading, ':', ''), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS Section,
       replace(trim(regexp_replace(lower(regexp_replace(regexp_replace(text, '_{3,}', '', 'g'), '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}.,!?;]', '', 'g')), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), ' '), 'name unit no admission date discharge date date of birth ', '') AS Text
FROM sections
