WITH {curated}, {scored:1},
acts AS (SELECT unnest(hid) AS a, unnest(range(128)) AS unit FROM hidden)
SELECT CAST(unit AS INTEGER) AS unit, count(*) AS n, avg(CASE WHEN a = 0 THEN 1.0 ELSE 0.0 END) AS zero_share,
       avg(a) AS mean_activation, max(a) AS max_activation,
       avg(CASE WHEN a = 0 THEN 1.0 ELSE 0.0 END) = 1.0 AS dead
FROM acts GROUP BY unit
