WITH {curated}, {scored:1}
SELECT source, count(*) AS n,
       sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy, avg(ce) AS loss
FROM predicted GROUP BY source
