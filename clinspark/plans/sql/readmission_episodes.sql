-- Episodes of ICU stays: a stay continues the previous one's episode when it starts
-- more than 0 and at most 30 days after the previous stay's outtime.
WITH seq AS (
  SELECT subject_id, stay_id, intime, outtime,
         lag(outtime) OVER w AS prev_outtime,
         lag(stay_id) OVER w AS prev_stay,
         row_number() OVER w AS pos
  FROM icustays WINDOW w AS (PARTITION BY subject_id ORDER BY intime ASC NULLS LAST, stay_id ASC)
), flagged AS (
  SELECT *, NOT coalesce(prev_stay IS NOT NULL
        AND (epoch_us(intime) - epoch_us(prev_outtime)) / 86400000000.0 > 0
        AND (epoch_us(intime) - epoch_us(prev_outtime)) / 86400000000.0 <= 30, false) AS is_start
  FROM seq
), grouped AS (
  SELECT *, sum(CAST(is_start AS INTEGER)) OVER (PARTITION BY subject_id ORDER BY pos
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS episode_no
  FROM flagged
), ep AS (
  SELECT *, first_value(stay_id) OVER (PARTITION BY subject_id, episode_no ORDER BY pos) AS EpisodeID,
         row_number() OVER (PARTITION BY subject_id, episode_no ORDER BY pos) AS EpisodeIndex,
         count(*) OVER (PARTITION BY subject_id, episode_no) AS EpisodeSize
  FROM grouped
)
SELECT subject_id AS PatientID, stay_id AS StayID, EpisodeID,
       CAST(EpisodeIndex AS INTEGER) AS EpisodeIndex, CAST(EpisodeSize AS INTEGER) AS EpisodeSize
FROM ep
