-- Notes per admission with their time span and cleaned text size.
WITH n AS (
SELECT subject_id AS PatientID, charttime AS RecordTime, hadm_id AS AdmissionID,
       replace(trim(regexp_replace(lower(regexp_replace(regexp_replace(coalesce(text, ''), '_{3,}', '', 'g'), '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}.,!?;]', '', 'g')), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), ' '), 'name unit no admission date discharge date date of birth ', '') AS Text
FROM discharge
)
SELECT PatientID, AdmissionID, count(*) AS notes, min(RecordTime) AS first_time, max(RecordTime) AS last_time,
       CAST(sum(length(Text)) AS BIGINT) AS text_chars, count(*) FILTER (WHERE Text = '') AS empty_notes
FROM n GROUP BY PatientID, AdmissionID
