-- Stay labels: each ICU stay joined to its admission and patient, with mortality
-- in the unit and in hospital, and readmission by the very next stay or by death.
WITH joined AS (
  SELECT s.subject_id, s.hadm_id, s.stay_id, s.intime, s.outtime, s.los,
         a.admittime, a.dischtime, a.deathtime, p.gender, p.anchor_age, p.dod
  FROM icustays s
  JOIN admissions a ON a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id
  JOIN patients p ON p.subject_id = s.subject_id
), seq AS (
  SELECT *,
         lead(stay_id) OVER w AS next_stay_id,
         lead(intime) OVER w AS next_intime
  FROM joined
  WINDOW w AS (PARTITION BY subject_id ORDER BY intime ASC NULLS LAST, stay_id ASC)
), gaps AS (
  SELECT *,
         (epoch_us(next_intime) - epoch_us(outtime)) / 86400000000.0 AS days_to_next,
         (epoch_us(dod) - epoch_us(outtime)) / 86400000000.0 AS days_to_death,
         CAST(coalesce(dod BETWEEN intime AND outtime OR deathtime BETWEEN intime AND outtime, false) AS INTEGER) AS in_unit,
         CAST(coalesce(dod BETWEEN admittime AND dischtime OR deathtime BETWEEN admittime AND dischtime, false) AS INTEGER) AS in_hosp
  FROM seq
)
SELECT subject_id AS PatientID, hadm_id AS AdmissionID, stay_id AS StayID,
       admittime AS AdmissionTime, dischtime AS DischargeTime, deathtime AS DeathTime,
       intime AS ICUAdmissionTime, outtime AS ICUDischargeTime, dod AS DeathDate,
       24.0 * los AS LOS,
       in_unit AS InUnitOutcome, in_hosp AS InHospitalOutcome,
       CAST(anchor_age AS INTEGER) AS Age,
       CAST(coalesce(gender = 'M', false) AS INTEGER) AS Sex,
       CAST(coalesce((days_to_next > 0 AND days_to_next <= 30)
            OR (next_stay_id IS NULL AND days_to_death > 0 AND days_to_death <= 30), false) AS INTEGER) AS Readmission,
       greatest(in_unit, in_hosp) AS Outcome
FROM gaps
