WITH {curated},
px AS (SELECT label, unnest(flatten(image)) / 255.0::DOUBLE AS v, unnest(range(784)) AS position
       FROM curated WHERE split = 'train'),
means AS (SELECT label, position, avg(v) AS m, count(*) AS n FROM px GROUP BY label, position)
SELECT label, max(n) AS n, list(m ORDER BY position) AS mean_image FROM means GROUP BY label
