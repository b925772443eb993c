-- Chart items absent from the item dictionary, with volume and time span.
SELECT c.itemid, count(*) AS "rows", count(DISTINCT c.stay_id) AS stays,
       min(c.charttime) AS first_charttime, max(c.charttime) AS last_charttime
FROM chartevents c
WHERE NOT EXISTS (SELECT 1 FROM item_dictionary d WHERE d.itemid = c.itemid)
GROUP BY c.itemid
