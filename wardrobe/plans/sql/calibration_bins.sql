WITH {curated}, {scored:2}
SELECT CAST(least(floor(confidence / 10), 9) AS INTEGER) AS bin, count(*) AS n,
       avg(confidence) AS mean_confidence,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy,
       avg(confidence) / 100 - avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS gap
FROM predicted GROUP BY 1
