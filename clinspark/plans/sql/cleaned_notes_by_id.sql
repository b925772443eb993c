-- Cleaned discharge notes keyed by note id.
SELECT note_id, subject_id AS PatientID, hadm_id AS AdmissionID, charttime AS RecordTime, note_type,
       replace(trim(regexp_replace(lower(regexp_replace(regexp_replace(coalesce(text, ''), '_{3,}', '', 'g'), '[^\p{L}\p{N}_\t-\r\x{1c}-\x{1f}\x{85}\p{Z}.,!?;]', '', 'g')), '[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+', ' ', 'g'), ' '), 'name unit no admission date discharge date date of birth ', '') AS Text
FROM discharge
