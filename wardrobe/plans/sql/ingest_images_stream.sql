WITH {curated}
SELECT image_id, split, label, image, source, captured_at, ingested_at FROM curated
