-- All dated events of a patient in one order.
WITH events AS (
  SELECT subject_id, admittime AS t, 1 AS k, 'admission' AS kind, hadm_id, admission_type AS detail FROM admissions
  UNION ALL SELECT subject_id, intime, 2, 'icu_in', hadm_id, first_careunit FROM icustays
  UNION ALL SELECT subject_id, chartdate, 3, 'procedure', hadm_id, icd_code FROM procedures_icd
  UNION ALL SELECT subject_id, starttime, 4, 'prescription', hadm_id, drug FROM prescriptions
  UNION ALL SELECT subject_id, outtime, 5, 'icu_out', hadm_id, last_careunit FROM icustays
  UNION ALL SELECT subject_id, dischtime, 6, 'discharge', hadm_id, discharge_location FROM admissions
  UNION ALL SELECT subject_id, charttime, 7, 'note', hadm_id, note_id FROM discharge
  UNION ALL SELECT subject_id, dod, 8, 'death', NULL, NULL FROM patients
)
SELECT subject_id AS PatientID, row_number() OVER w AS EventIndex, t AS EventTime, kind AS EventType, hadm_id AS AdmissionID, detail AS Detail,
       (epoch_us(t) - epoch_us(lag(t) OVER w)) / 3600000000.0 AS HoursSincePrevious
FROM events WHERE t IS NOT NULL
WINDOW w AS (PARTITION BY subject_id ORDER BY t, k, hadm_id NULLS LAST, detail NULLS LAST)
