-- Stays with chart rows stored more than once verbatim.
WITH g AS (
  SELECT stay_id, count(*) AS n FROM chartevents
  GROUP BY subject_id, hadm_id, stay_id, caregiver_id, charttime, storetime, itemid, value, valuenum, valueuom, warning
)
SELECT stay_id AS StayID, sum(n) - count(*) AS repeated_rows, count(*) AS distinct_rows
FROM g GROUP BY stay_id HAVING sum(n) - count(*) > 0
