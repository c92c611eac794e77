WITH {curated}
SELECT image_id, source, split, label, reason FROM checked WHERE reason IS NOT NULL
