WITH {curated},
shaped AS (
  SELECT CAST(len(image) AS INTEGER) AS height,
         CAST(list_min(list_transform(image, lambda r: coalesce(len(r), 0))) AS INTEGER) AS min_width,
         CAST(list_max(list_transform(image, lambda r: coalesce(len(r), 0))) AS INTEGER) AS max_width
  FROM checked)
SELECT height, min_width, max_width, count(*) AS n FROM shaped GROUP BY ALL
