WITH {curated}
SELECT image_id, split, label,
       list_transform(image, lambda r: list_transform(r, lambda v: v / 255.0::DOUBLE)) AS image
FROM curated
