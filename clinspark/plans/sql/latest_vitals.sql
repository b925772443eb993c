-- Latest standardized reading per (stay, variable) and the number of readings.
WITH std AS (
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

, last AS (
  SELECT subject_id, charttime, hadm_id, stay_id, variable, arg_max_null(std, seq) AS std
  FROM readings GROUP BY subject_id, charttime, hadm_id, stay_id, variable
)
SELECT subject_id AS PatientID, hadm_id AS AdmissionID, stay_id AS StayID, charttime AS RecordTime,
       variable AS Variable, std AS Value
FROM last WHERE std IS NOT NULL

)
SELECT PatientID, AdmissionID, StayID, Variable, max(RecordTime) AS RecordTime,
       arg_max(Value, RecordTime) AS Value, count(*) AS readings
FROM std GROUP BY PatientID, AdmissionID, StayID, Variable
