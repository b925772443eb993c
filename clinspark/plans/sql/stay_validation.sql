-- Quarantine report: one row per (stay, failed check).
WITH s AS (
  SELECT i.stay_id, i.subject_id, i.hadm_id, i.intime, i.outtime,
         EXISTS (SELECT 1 FROM admissions a WHERE a.subject_id = i.subject_id AND a.hadm_id = i.hadm_id) AS has_adm,
         EXISTS (SELECT 1 FROM patients p WHERE p.subject_id = i.subject_id) AS has_pat,
         EXISTS (SELECT 1 FROM admissions a WHERE a.subject_id = i.subject_id AND a.hadm_id = i.hadm_id
                 AND (i.intime < a.admittime OR i.outtime > a.dischtime)) AS outside
  FROM icustays i
), c AS (
  SELECT stay_id, subject_id, hadm_id, 'no_admission' AS "check" FROM s WHERE NOT has_adm
  UNION ALL SELECT stay_id, subject_id, hadm_id, 'no_patient' FROM s WHERE NOT has_pat
  UNION ALL SELECT stay_id, subject_id, hadm_id, 'no_outtime' FROM s WHERE outtime IS NULL
  UNION ALL SELECT stay_id, subject_id, hadm_id, 'outtime_before_intime' FROM s WHERE outtime < intime
  UNION ALL SELECT stay_id, subject_id, hadm_id, 'outside_admission' FROM s WHERE outside
)
SELECT DISTINCT stay_id AS StayID, subject_id AS PatientID, hadm_id AS AdmissionID, "check" FROM c
