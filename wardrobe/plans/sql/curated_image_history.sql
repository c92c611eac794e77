WITH versions AS (
  SELECT *, lead(ingested_at) OVER (PARTITION BY image_id ORDER BY ingested_at) AS valid_to
  FROM (SELECT * FROM garment_images QUALIFY row_number() OVER (PARTITION BY image_id, ingested_at) = 1))
SELECT image_id, ingested_at AS valid_from, valid_to, lower(trim(split)) AS split, label, image, source, captured_at
FROM versions
WHERE lower(trim(split)) IN ('train', 'test') AND label BETWEEN 0 AND 9 AND len(image) = 28
  AND len(list_filter(image, lambda r: r IS NULL OR len(r) <> 28)) = 0
  AND len(list_filter(flatten(image), lambda v: v IS NULL OR v < 0 OR v > 255)) = 0
