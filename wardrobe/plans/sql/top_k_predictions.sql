WITH {curated}, {scored:1},
ranked AS (
  SELECT image_id, unnest(range(10)) AS k, unnest(p) AS probability FROM predicted),
r AS (SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY probability DESC, k) AS rank FROM ranked)
SELECT r.image_id, CAST(r.rank AS INTEGER) AS rank, CAST(r.k AS INTEGER) AS class_label, n.class_name, r.probability
FROM r JOIN names n ON n.k = r.k WHERE r.rank <= 3
