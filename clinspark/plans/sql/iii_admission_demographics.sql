-- Older-system admissions with sex, capped age and in-hospital mortality.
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
)
SELECT * FROM demo
