WITH {curated},
x AS (SELECT image_id, split, label, list_transform(flatten(image), lambda v: v::DOUBLE) AS v FROM curated),
n AS (SELECT *, list_dot_product(v, v) AS vv FROM x),
d AS (
  SELECT q.image_id, t.image_id AS neighbour_id, t.label AS neighbour_label,
         q.vv + t.vv - 2 * list_dot_product(q.v, t.v) AS d2
  FROM n q, n t WHERE q.split = 'test' AND t.split = 'train'),
r AS (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY d2, neighbour_id) AS rank FROM d)
SELECT image_id, CAST(rank AS INTEGER) AS rank, neighbour_id, neighbour_label, sqrt(d2) / 255 AS distance
FROM r WHERE rank <= 5
