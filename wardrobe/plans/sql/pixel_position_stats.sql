WITH {curated},
px AS (SELECT split, unnest(flatten(image)) / 255.0::DOUBLE AS v, unnest(range(784)) AS position FROM curated)
SELECT split, CAST(position AS INTEGER) AS position, count(*) AS n, avg(v) AS mean, stddev_pop(v) AS stddev
FROM px GROUP BY split, position
