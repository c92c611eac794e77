WITH {curated}
SELECT image_id, label, list_transform(flatten(image), lambda v: v / 255.0::DOUBLE) AS features FROM curated
