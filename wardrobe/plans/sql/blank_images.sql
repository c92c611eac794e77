WITH {curated}
SELECT image_id, split, label, source, CAST(list_min(flatten(image)) AS INTEGER) AS value
FROM curated WHERE list_min(flatten(image)) = list_max(flatten(image))
