-- Product-limit estimate from each patient's first ICU admission.
WITH first AS (
  SELECT * FROM icustays QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY intime, stay_id) = 1
), times AS (
  SELECT subject_id, unnest([intime, outtime]) AS t FROM icustays UNION ALL SELECT subject_id, unnest([admittime, dischtime]) FROM admissions
), own AS (
  SELECT f.first_careunit, p.dod IS NOT NULL AS died,
         CAST(coalesce(p.dod, (SELECT max(t) FROM times WHERE times.subject_id = f.subject_id)) AS DATE) - CAST(f.intime AS DATE) AS day
  FROM first f JOIN patients p ON p.subject_id = f.subject_id
), days AS (
  SELECT first_careunit, day, count(*) FILTER (died) AS deaths, count(*) FILTER (NOT died) AS censored FROM own WHERE day >= 0 GROUP BY ALL
), risk AS (
  SELECT *, (SELECT count(*) FROM own WHERE own.first_careunit = days.first_careunit AND own.day >= days.day) AS at_risk FROM days
)
SELECT first_careunit, day::INT AS Day, at_risk, deaths, censored,
       product(1 - deaths / at_risk) OVER (PARTITION BY first_careunit ORDER BY day ROWS UNBOUNDED PRECEDING) AS survival
FROM risk
