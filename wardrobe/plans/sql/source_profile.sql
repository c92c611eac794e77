WITH {curated},
raw_stats AS (
  SELECT source, count(*) AS raw_rows, count(DISTINCT image_id) AS distinct_images,
         CAST(sum(CASE WHEN epoch_us(ingested_at) - epoch_us(captured_at) > 86400000000 THEN 1 ELSE 0 END) AS BIGINT) AS late_rows
  FROM garment_images GROUP BY source),
kept AS (
  SELECT source, count(*) FILTER (WHERE reason IS NULL) AS valid_images,
         count(*) FILTER (WHERE reason IS NOT NULL) AS quarantined_images
  FROM checked GROUP BY source)
SELECT r.source, r.raw_rows, r.distinct_images,
       coalesce(k.valid_images, 0) AS valid_images, coalesce(k.quarantined_images, 0) AS quarantined_images,
       r.late_rows
FROM raw_stats r LEFT JOIN kept k ON k.source = r.source
