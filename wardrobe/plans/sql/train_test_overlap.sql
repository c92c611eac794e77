WITH {curated},
tr AS (SELECT flatten(image) AS grid, list_sort(list(image_id)) AS train_image_ids, list(DISTINCT label) AS labels
       FROM curated WHERE split = 'train' GROUP BY flatten(image))
SELECT c.image_id AS test_image_id, c.label, tr.train_image_ids,
       len(tr.labels) = 1 AND tr.labels[1] = c.label AS same_label
FROM curated c JOIN tr ON tr.grid = flatten(c.image) WHERE c.split = 'test'
