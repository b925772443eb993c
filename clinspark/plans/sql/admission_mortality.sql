-- In-hospital mortality of every admission: death date or death time inside the stay.
SELECT a.subject_id AS PatientID, a.hadm_id AS AdmissionID,
       a.admittime AS AdmissionTime, a.dischtime AS DischargeTime,
       CAST(coalesce(p.dod BETWEEN a.admittime AND a.dischtime
            OR a.deathtime BETWEEN a.admittime AND a.dischtime, false) AS INTEGER) AS InHospitalOutcome
FROM admissions a JOIN patients p ON p.subject_id = a.subject_id
