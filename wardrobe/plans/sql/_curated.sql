latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY image_id ORDER BY ingested_at DESC) AS rn
    FROM garment_images) WHERE rn = 1
),
checked AS (
  SELECT *, CASE
    WHEN split IS NULL OR lower(trim(split)) NOT IN ('train', 'test') THEN 'split'
    WHEN label IS NULL OR label < 0 OR label > 9 THEN 'label'
    WHEN image IS NULL THEN 'null_image'
    WHEN len(image) <> 28 OR len(list_filter(image, lambda r: r IS NULL OR len(r) <> 28)) > 0 THEN 'shape'
    WHEN len(list_filter(flatten(image), lambda v: v IS NULL)) > 0 THEN 'null_pixel'
    WHEN len(list_filter(flatten(image), lambda v: v < 0 OR v > 255)) > 0 THEN 'pixel_range'
  END AS reason
  FROM latest
),
curated AS (
  SELECT image_id, lower(trim(split)) AS split, label, image, source, captured_at, ingested_at
  FROM checked WHERE reason IS NULL
)
