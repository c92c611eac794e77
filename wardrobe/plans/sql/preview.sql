WITH {curated},
names AS (SELECT * FROM (VALUES
  (0, 'T-shirt/top'), (1, 'Trouser'), (2, 'Pullover'), (3, 'Dress'), (4, 'Coat'),
  (5, 'Sandal'), (6, 'Shirt'), (7, 'Sneaker'), (8, 'Bag'), (9, 'Ankle boot')) AS t(k, class_name)),
firsts AS (
  SELECT CAST(row_number() OVER (ORDER BY image_id) - 1 AS INTEGER) AS pos, image_id, label, image
  FROM (SELECT * FROM curated WHERE split = 'train' ORDER BY image_id LIMIT 25))
SELECT f.pos, CAST(f.pos // 5 AS INTEGER) AS grid_row, CAST(f.pos % 5 AS INTEGER) AS grid_col, f.image_id, f.label,
       n.class_name, list_transform(f.image, lambda r: list_transform(r, lambda v: v / 255.0::DOUBLE)) AS image
FROM firsts f JOIN names n ON n.k = f.label
