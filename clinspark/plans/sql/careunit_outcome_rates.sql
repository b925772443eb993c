-- Outcome and readmission counts and mean length of stay per first care unit.
WITH joined AS (
  SELECT s.subject_id, s.hadm_id, s.stay_id, s.intime, s.outtime, s.los, s.first_careunit,
         a.admittime, a.dischtime, a.deathtime, p.dod
  FROM icustays s
  JOIN admissions a ON a.subject_id = s.subject_id AND a.hadm_id = s.hadm_id
  JOIN patients p ON p.subject_id = s.subject_id
), seq AS (
  SELECT *, lead(stay_id) OVER w AS next_stay_id, lead(intime) OVER w AS next_intime
  FROM joined WINDOW w AS (PARTITION BY subject_id ORDER BY intime ASC NULLS LAST, stay_id ASC)
), lab AS (
  SELECT first_careunit, subject_id, 24.0 * los AS los_h,
         CAST(coalesce(dod BETWEEN intime AND outtime OR deathtime BETWEEN intime AND outtime, false) AS INTEGER) AS in_unit,
         CAST(coalesce(dod BETWEEN admittime AND dischtime OR deathtime BETWEEN admittime AND dischtime, false) AS INTEGER) AS in_hosp,
         (epoch_us(next_intime) - epoch_us(outtime)) / 86400000000.0 AS dn,
         (epoch_us(dod) - epoch_us(outtime)) / 86400000000.0 AS dd,
         next_stay_id
  FROM seq
)
SELECT first_careunit,
       CAST(count(*) AS BIGINT) AS stays,
       CAST(count(DISTINCT subject_id) AS BIGINT) AS patients,
       CAST(sum(in_unit) AS BIGINT) AS in_unit_deaths,
       CAST(sum(greatest(in_unit, in_hosp)) AS BIGINT) AS deaths,
       CAST(sum(CASE WHEN (dn > 0 AND dn <= 30) OR (next_stay_id IS NULL AND dd > 0 AND dd <= 30) THEN 1 ELSE 0 END) AS BIGINT) AS readmissions,
       avg(los_h) AS mean_los_hours
FROM lab GROUP BY first_careunit
