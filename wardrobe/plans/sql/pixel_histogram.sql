WITH {curated},
px AS (SELECT split, unnest(flatten(image)) AS value FROM curated)
SELECT split, CAST(value AS INTEGER) AS value, count(*) AS n FROM px GROUP BY split, value
