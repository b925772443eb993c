-- Labelled note table: demographics with the admission's first-day document.
WITH a AS (
  SELECT row_number() OVER () AS seq, * FROM admissions_iii
), a1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY subject_id, hadm_id ORDER BY seq) AS rn FROM a) WHERE rn = 1
), p AS (
  SELECT row_number() OVER () AS seq, * FROM patients_iii
), p1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY row_id, subject_id ORDER BY seq) AS rn FROM p) WHERE rn = 1
), demo AS (
  SELECT a1.subject_id AS PatientID, a1.hadm_id AS AdmissionID, a1.admittime AS AdmissionTime,
         a1.dischtime AS DischargeTime, a1.deathtime AS DeathTime, p1.dod AS DOD,
         CAST(coalesce(p1.gender = 'M', false) AS INTEGER) AS Gender, p1.dob AS DOB,
         CAST(coalesce(p1.dod BETWEEN a1.admittime AND a1.dischtime OR a1.deathtime BETWEEN a1.admittime AND a1.dischtime, false) AS INTEGER) AS InHospitalOutcome,
         CAST(CASE WHEN year(a1.admittime) - year(p1.dob) >= 90 OR year(a1.admittime) - year(p1.dob) <= 0 THEN 90
                   ELSE year(a1.admittime) - year(p1.dob) END AS INTEGER) AS Age
  FROM a1 JOIN p1 ON p1.subject_id = a1.subject_id
), first_notes AS (
WITH n AS (
  SELECT row_number() OVER () AS seq, * FROM noteevents
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY subject_id, hadm_id, chartdate, charttime ORDER BY seq) AS rn FROM n
), dedup AS (
  SELECT * FROM ranked WHERE rn = 1
), q AS (
  SELECT * FROM dedup WHERE iserror IS NULL AND category IN ('Physician ', 'Nursing', 'Nursing/other') AND hadm_id IS NOT NULL
), f AS (
  SELECT subject_id, hadm_id, min(chartdate) AS d FROM q GROUP BY subject_id, hadm_id
), qd AS (
  SELECT q.* FROM q JOIN f ON f.subject_id = q.subject_id AND f.hadm_id = q.hadm_id AND f.d = q.chartdate
), blocks AS (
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
)
SELECT CAST(d.PatientID AS VARCHAR) || '_' || CAST(d.AdmissionID AS VARCHAR) AS RecordID, d.*, n.RecordDate, n.Text
FROM demo d JOIN first_notes n ON n.PatientID = d.PatientID AND n.AdmissionID = d.AdmissionID
