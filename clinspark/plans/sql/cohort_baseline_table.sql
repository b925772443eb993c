-- Characteristics of each noted admission on its latest panel day, by outcome.
WITH panel AS (
  -- Daily panel: last 7 observed dates per admission plus one folded summary row.
  WITH wide AS (
  WITH ce AS (
    SELECT row_number() OVER () AS seq, * FROM chartevents
  ), mapped AS (
    SELECT ce.*, d.variable, d.item_label,
           CASE WHEN regexp_matches(trim(ce.value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)), '^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN CAST(trim(ce.value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS num
    FROM ce JOIN item_dictionary d ON d.itemid = ce.itemid
  ), readings AS (
    SELECT *,
      CASE
        WHEN variable = 'Capillary refill rate' THEN
          CASE WHEN lower(value) LIKE '%abnormal%' THEN 1.0 WHEN lower(value) LIKE '%normal%' THEN 0.0 END
        WHEN variable IN ('Glascow coma scale eye opening', 'Glascow coma scale motor response', 'Glascow coma scale verbal response')
          THEN CAST(valuenum AS DOUBLE)
        WHEN variable = 'Temperature' THEN
          round_even((CASE WHEN lower(item_label) LIKE '%f%' THEN (num - 32.0) * 5.0 / 9.0 ELSE num END) * 100.0, 0) / 100.0
        WHEN variable = 'Weight' THEN
          round_even((CASE WHEN lower(item_label) LIKE '%lbs%' THEN num * 0.453592 ELSE num END) * 100.0, 0) / 100.0
        WHEN variable = 'Height' THEN
          round_even((CASE WHEN lower(item_label) LIKE '%cm%' THEN num ELSE num * 2.54 END) * 100.0, 0) / 100.0
        ELSE num
      END AS std
    FROM mapped
  )

  , wide AS (
    SELECT subject_id AS PatientID, hadm_id AS AdmissionID, stay_id AS StayID, charttime AS RecordTime,
      arg_max_null(std, CASE WHEN variable = 'Capillary refill rate' THEN seq END) AS capillary_refill_rate,
      arg_max_null(std, CASE WHEN variable = 'Diastolic blood pressure' THEN seq END) AS diastolic_blood_pressure,
      arg_max_null(std, CASE WHEN variable = 'Fraction inspired oxygen' THEN seq END) AS fraction_inspired_oxygen,
      arg_max_null(std, CASE WHEN variable = 'Glascow coma scale eye opening' THEN seq END) AS glascow_coma_scale_eye_opening,
      arg_max_null(std, CASE WHEN variable = 'Glascow coma scale motor response' THEN seq END) AS glascow_coma_scale_motor_response,
      arg_max_null(std, CASE WHEN variable = 'Glascow coma scale verbal response' THEN seq END) AS glascow_coma_scale_verbal_response,
      arg_max_null(std, CASE WHEN variable = 'Glucose' THEN seq END) AS glucose,
      arg_max_null(std, CASE WHEN variable = 'Heart Rate' THEN seq END) AS heart_rate,
      arg_max_null(std, CASE WHEN variable = 'Height' THEN seq END) AS height,
      arg_max_null(std, CASE WHEN variable = 'Mean blood pressure' THEN seq END) AS mean_blood_pressure,
      arg_max_null(std, CASE WHEN variable = 'Oxygen saturation' THEN seq END) AS oxygen_saturation,
      arg_max_null(std, CASE WHEN variable = 'Respiratory rate' THEN seq END) AS respiratory_rate,
      arg_max_null(std, CASE WHEN variable = 'Systolic blood pressure' THEN seq END) AS systolic_blood_pressure,
      arg_max_null(std, CASE WHEN variable = 'Temperature' THEN seq END) AS temperature,
      arg_max_null(std, CASE WHEN variable = 'Weight' THEN seq END) AS weight,
      arg_max_null(std, CASE WHEN variable = 'pH' THEN seq END) AS ph
    FROM readings GROUP BY subject_id, hadm_id, stay_id, charttime
  )
  SELECT PatientID, RecordTime, AdmissionID, StayID,
         capillary_refill_rate, diastolic_blood_pressure, fraction_inspired_oxygen,
         glascow_coma_scale_eye_opening, glascow_coma_scale_motor_response,
         coalesce(glascow_coma_scale_eye_opening, 0) + coalesce(glascow_coma_scale_motor_response, 0)
           + coalesce(glascow_coma_scale_verbal_response, 0) AS glascow_coma_scale_total,
         glascow_coma_scale_verbal_response, glucose, heart_rate, height, mean_blood_pressure,
         oxygen_saturation, respiratory_rate, systolic_blood_pressure, temperature, weight, ph
  FROM wide
  WHERE coalesce(capillary_refill_rate, diastolic_blood_pressure, fraction_inspired_oxygen,
                 glascow_coma_scale_eye_opening, glascow_coma_scale_motor_response,
                 glascow_coma_scale_verbal_response, glucose, heart_rate, height, mean_blood_pressure,
                 oxygen_saturation, respiratory_rate, systolic_blood_pressure, temperature, weight, ph) IS NOT NULL

  ), stays AS (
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

  ), days AS (
    SELECT w.PatientID, w.AdmissionID, w.StayID, CAST(w.RecordTime AS DATE) AS d,
           arg_max(capillary_refill_rate, w.RecordTime) AS capillary_refill_rate,
           arg_max(diastolic_blood_pressure, w.RecordTime) AS diastolic_blood_pressure,
           arg_max(fraction_inspired_oxygen, w.RecordTime) AS fraction_inspired_oxygen,
           arg_max(glascow_coma_scale_eye_opening, w.RecordTime) AS glascow_coma_scale_eye_opening,
           arg_max(glascow_coma_scale_motor_response, w.RecordTime) AS glascow_coma_scale_motor_response,
           arg_max(glascow_coma_scale_verbal_response, w.RecordTime) AS glascow_coma_scale_verbal_response,
           arg_max(glucose, w.RecordTime) AS glucose,
           arg_max(heart_rate, w.RecordTime) AS heart_rate,
           arg_max(height, w.RecordTime) AS height,
           arg_max(mean_blood_pressure, w.RecordTime) AS mean_blood_pressure,
           arg_max(oxygen_saturation, w.RecordTime) AS oxygen_saturation,
           arg_max(respiratory_rate, w.RecordTime) AS respiratory_rate,
           arg_max(systolic_blood_pressure, w.RecordTime) AS systolic_blood_pressure,
           arg_max(temperature, w.RecordTime) AS temperature,
           arg_max(weight, w.RecordTime) AS weight,
           arg_max(ph, w.RecordTime) AS ph
    FROM wide w GROUP BY w.PatientID, w.AdmissionID, w.StayID, CAST(w.RecordTime AS DATE)
  ), joined AS (
    SELECT d.*, s.ICUAdmissionTime, s.Outcome, s.LOS, s.Readmission, s.Age, s.Sex
    FROM days d JOIN stays s ON s.PatientID = d.PatientID AND s.AdmissionID = d.AdmissionID AND s.StayID = d.StayID
  ), dates AS (
    SELECT DISTINCT PatientID, AdmissionID, d FROM joined
  ), ranked AS (
    SELECT *, dense_rank() OVER (PARTITION BY PatientID, AdmissionID ORDER BY d DESC) AS r FROM dates
  ), cut AS (
    SELECT PatientID, AdmissionID, d AS cutoff FROM ranked WHERE r = 8
  ), folded AS (
    SELECT j.*, CASE WHEN c.cutoff IS NOT NULL AND j.d <= c.cutoff THEN c.cutoff ELSE j.d END AS fd
    FROM joined j LEFT JOIN cut c ON c.PatientID = j.PatientID AND c.AdmissionID = j.AdmissionID
  ), agg AS (
    SELECT PatientID, AdmissionID, fd AS RecordTime,
           arg_max(Outcome, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS Outcome,
           arg_max(LOS, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS LOS,
           arg_max(Readmission, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS Readmission,
           arg_max(Age, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS Age,
           arg_max(Sex, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS Sex,
           arg_max(capillary_refill_rate, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS capillary_refill_rate,
           arg_max(diastolic_blood_pressure, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS diastolic_blood_pressure,
           arg_max(fraction_inspired_oxygen, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS fraction_inspired_oxygen,
           arg_max(glascow_coma_scale_eye_opening, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS glascow_coma_scale_eye_opening,
           arg_max(glascow_coma_scale_motor_response, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS glascow_coma_scale_motor_response,
           arg_max(glascow_coma_scale_verbal_response, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS glascow_coma_scale_verbal_response,
           arg_max(glucose, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS glucose,
           arg_max(heart_rate, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS heart_rate,
           arg_max(height, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS height,
           arg_max(mean_blood_pressure, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS mean_blood_pressure,
           arg_max(oxygen_saturation, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS oxygen_saturation,
           arg_max(respiratory_rate, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS respiratory_rate,
           arg_max(systolic_blood_pressure, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS systolic_blood_pressure,
           arg_max(temperature, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS temperature,
           arg_max(weight, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS weight,
           arg_max(ph, struct_pack(d := d, n := ICUAdmissionTime IS NULL, t := ICUAdmissionTime, s := StayID)) AS ph
    FROM folded GROUP BY PatientID, AdmissionID, fd
  )
  SELECT PatientID, AdmissionID, RecordTime, Outcome, LOS, Readmission, Age, Sex,
         capillary_refill_rate, diastolic_blood_pressure, fraction_inspired_oxygen, glascow_coma_scale_eye_opening, glascow_coma_scale_motor_response, CAST(coalesce(glascow_coma_scale_eye_opening, 0) + coalesce(glascow_coma_scale_motor_response, 0) + coalesce(glascow_coma_scale_verbal_response, 0) AS INTEGER) AS glascow_coma_scale_total, glascow_coma_scale_verbal_response, glucose, heart_rate, height, mean_blood_pressure, oxygen_saturation, respiratory_rate, systolic_blood_pressure, temperature, weight, ph
  FROM agg
), latest AS (
  SELECT * FROM panel SEMI JOIN (SELECT subject_id AS PatientID, hadm_id AS AdmissionID FROM discharge) USING (PatientID, AdmissionID)
  QUALIFY row_number() OVER (PARTITION BY PatientID, AdmissionID ORDER BY RecordTime DESC) = 1
), cells AS (
  SELECT Outcome, characteristic, value FROM (
    SELECT Outcome, Age::DOUBLE AS Age, Sex::DOUBLE AS Sex, LOS::DOUBLE AS LOS, Readmission::DOUBLE AS Readmission, capillary_refill_rate::DOUBLE AS capillary_refill_rate, diastolic_blood_pressure::DOUBLE AS diastolic_blood_pressure, fraction_inspired_oxygen::DOUBLE AS fraction_inspired_oxygen, glascow_coma_scale_eye_opening::DOUBLE AS glascow_coma_scale_eye_opening, glascow_coma_scale_motor_response::DOUBLE AS glascow_coma_scale_motor_response, glascow_coma_scale_total::DOUBLE AS glascow_coma_scale_total, glascow_coma_scale_verbal_response::DOUBLE AS glascow_coma_scale_verbal_response, glucose::DOUBLE AS glucose, heart_rate::DOUBLE AS heart_rate, height::DOUBLE AS height, mean_blood_pressure::DOUBLE AS mean_blood_pressure, oxygen_saturation::DOUBLE AS oxygen_saturation, respiratory_rate::DOUBLE AS respiratory_rate, systolic_blood_pressure::DOUBLE AS systolic_blood_pressure, temperature::DOUBLE AS temperature, weight::DOUBLE AS weight, ph::DOUBLE AS ph FROM latest)
  UNPIVOT INCLUDE NULLS (value FOR characteristic IN (Age, Sex, LOS, Readmission, capillary_refill_rate, diastolic_blood_pressure, fraction_inspired_oxygen, glascow_coma_scale_eye_opening, glascow_coma_scale_motor_response, glascow_coma_scale_total, glascow_coma_scale_verbal_response, glucose, heart_rate, height, mean_blood_pressure, oxygen_saturation, respiratory_rate, systolic_blood_pressure, temperature, weight, ph))
), sums AS (
  SELECT characteristic,
         count(value) FILTER (Outcome = 0) AS n_survived, avg(value) FILTER (Outcome = 0) AS mean_survived, stddev_samp(value) FILTER (Outcome = 0) AS sd_survived,
         count(value) FILTER (Outcome = 1) AS n_died, avg(value) FILTER (Outcome = 1) AS mean_died, stddev_samp(value) FILTER (Outcome = 1) AS sd_died
  FROM cells GROUP BY characteristic
)
SELECT *, (mean_died - mean_survived) / nullif(sqrt((sd_died * sd_died + sd_survived * sd_survived) / 2), 0) AS smd FROM sums
