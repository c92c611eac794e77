WITH {curated}, {scored:1}
SELECT CAST(1 AS BIGINT) AS model_id, count(*) AS n, avg(ce) AS loss,
       CASE WHEN count(*) > 0 THEN sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) END AS accuracy
FROM predicted
