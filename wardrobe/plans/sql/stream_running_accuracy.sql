WITH {curated}, {scored:1}
SELECT source, count(*) AS n, CAST(sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS BIGINT) AS correct
FROM predicted GROUP BY source
