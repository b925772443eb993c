-- Chart items holding at least 5% of all chart rows (exact counts).
WITH c AS (SELECT itemid, CAST(count(*) AS DOUBLE) AS n FROM chartevents GROUP BY itemid),
     t AS (SELECT sum(n) AS total FROM c)
SELECT itemid, n AS rows_estimate, n / total AS share_estimate FROM c, t WHERE n / total >= 0.05
