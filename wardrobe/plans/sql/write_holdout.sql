WITH {curated}
SELECT row_number() OVER (ORDER BY image_id) - 1 AS row_idx, image_id, label,
       list_transform(image, lambda r: list_transform(r, lambda v: v / 255.0::DOUBLE)) AS image
FROM curated WHERE split = 'test'
