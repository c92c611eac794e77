WITH {curated}, {checks},
s1 AS (SELECT * FROM (WITH {scored:1} SELECT 1 AS model_id, count(*) AS n, avg(ce) AS loss,
         sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy FROM predicted)),
s2 AS (SELECT * FROM (WITH {scored:2} SELECT 2 AS model_id, count(*) AS n, avg(ce) AS loss,
         sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) / count(*) AS accuracy FROM predicted)),
m AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2),
j AS (SELECT u.model_id, u.usable, m.n, m.loss, m.accuracy
      FROM usable_models u LEFT JOIN m ON m.model_id = u.model_id AND u.usable)
SELECT model_id, usable, n, loss, accuracy,
       CASE WHEN usable THEN CAST(dense_rank() OVER (ORDER BY accuracy DESC NULLS LAST) AS INTEGER) END AS rank
FROM j
