WITH v AS (SELECT DISTINCT ON (image_id, ingested_at) * FROM garment_images),
g AS (
  SELECT image_id, count(*) AS n_versions, count(label) AS n_labelled, min(label) AS lo, max(label) AS hi,
         arg_min_null(label, ingested_at) AS first_label, arg_max_null(label, ingested_at) AS latest_label,
         min(ingested_at) AS first_ingested_at, max(ingested_at) AS latest_ingested_at
  FROM v GROUP BY image_id)
SELECT image_id, n_versions, first_label, latest_label, first_ingested_at, latest_ingested_at
FROM g WHERE n_versions > 1 AND ((n_labelled > 0 AND n_labelled < n_versions) OR lo <> hi)
