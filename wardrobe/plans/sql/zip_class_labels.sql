WITH {curated},
names AS (SELECT * FROM (VALUES
  (0, 'T-shirt/top'), (1, 'Trouser'), (2, 'Pullover'), (3, 'Dress'), (4, 'Coat'),
  (5, 'Sandal'), (6, 'Shirt'), (7, 'Sneaker'), (8, 'Bag'), (9, 'Ankle boot')) AS t(position, class_name)),
firsts AS (
  SELECT CAST(row_number() OVER (ORDER BY image_id) - 1 AS INTEGER) AS position, label
  FROM (SELECT image_id, label FROM curated WHERE split = 'train' ORDER BY image_id LIMIT 10))
SELECT CAST(f.position AS INTEGER) AS position, n.class_name, f.label
FROM firsts f JOIN names n ON n.position = f.position
