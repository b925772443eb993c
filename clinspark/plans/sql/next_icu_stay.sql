-- Each ICU stay with the patient's next stay in (intime, stay_id) order and the gap in days.
SELECT subject_id AS PatientID, stay_id AS StayID, intime AS ICUAdmissionTime, outtime AS ICUDischargeTime,
       lead(stay_id) OVER w AS NextStayID,
       lead(intime) OVER w AS NextICUAdmissionTime,
       (epoch_us(lead(intime) OVER w) - epoch_us(outtime)) / 86400000000.0 AS DaysToNext
FROM icustays
WINDOW w AS (PARTITION BY subject_id ORDER BY intime ASC NULLS LAST, stay_id ASC)
