WITH {curated}, {scored:1}
SELECT count(*) AS n, CAST(coalesce(sum(CASE WHEN prediction = label THEN 1 ELSE 0 END), 0) AS BIGINT) AS correct,
       CASE WHEN count(*) > 0 THEN sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) END AS accuracy
FROM predicted
