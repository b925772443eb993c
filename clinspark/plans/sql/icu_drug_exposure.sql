-- Orders cut to the stay, then merged into unbroken covered periods.
WITH parts AS (
  SELECT i.subject_id, i.hadm_id, i.stay_id, lower(p.drug) AS drug,
         CASE WHEN p.starttime > i.intime THEN p.starttime ELSE i.intime END AS a,
         CASE WHEN p.stoptime < i.outtime THEN p.stoptime ELSE i.outtime END AS b
  FROM prescriptions p JOIN icustays i ON p.subject_id = i.subject_id AND p.hadm_id = i.hadm_id
  WHERE p.starttime IS NOT NULL AND p.stoptime IS NOT NULL AND i.intime IS NOT NULL AND i.outtime IS NOT NULL
), marked AS (
  SELECT *, coalesce(a > max(b) OVER (PARTITION BY subject_id, hadm_id, stay_id, drug ORDER BY a, b ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true) AS fresh
  FROM parts WHERE a < b
), numbered AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY subject_id, hadm_id, stay_id, drug ORDER BY a, fresh DESC, b ROWS UNBOUNDED PRECEDING) AS course FROM marked
), courses AS (
  SELECT subject_id, hadm_id, stay_id, drug, course, count(*) AS n, min(a) AS a, max(b) AS b FROM numbered GROUP BY ALL
)
SELECT subject_id AS PatientID, hadm_id AS AdmissionID, stay_id AS StayID, drug, sum(n)::BIGINT AS orders, min(a) AS first_start, max(b) AS last_stop,
       sum(epoch_us(b) - epoch_us(a)) / 3600000000.0 AS exposure_hours, count(*) AS courses
FROM courses GROUP BY subject_id, hadm_id, stay_id, drug
