WITH {curated},
g AS (
  SELECT flatten(image) AS grid, count(*) AS n_ids, min(image_id) AS first_image_id,
         list_sort(list(image_id)) AS image_ids, list_sort(list(DISTINCT label)) AS labels,
         list_sort(list(DISTINCT split)) AS splits
  FROM curated GROUP BY flatten(image))
SELECT first_image_id, image_ids, n_ids, labels, splits, len(labels) > 1 AS conflicting FROM g WHERE n_ids >= 2
