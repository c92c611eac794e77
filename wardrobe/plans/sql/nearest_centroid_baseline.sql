WITH {curated},
px AS (SELECT label, unnest(flatten(image)) / 255.0::DOUBLE AS v, unnest(range(784)) AS i FROM curated WHERE split = 'train'),
cen AS (SELECT label, list(m ORDER BY i) AS c FROM (SELECT label, i, avg(v) AS m FROM px GROUP BY label, i) GROUP BY label),
h AS (SELECT image_id, label, list_transform(flatten(image), lambda v: v / 255.0::DOUBLE) AS x FROM curated WHERE split = 'test'),
d AS (SELECT h.image_id, h.label, cen.label AS k, list_distance(h.x, cen.c) AS dist FROM h, cen),
r AS (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY dist, k) AS rn FROM d)
SELECT image_id, label, CAST(k AS INTEGER) AS prediction, dist AS distance FROM r WHERE rn = 1
