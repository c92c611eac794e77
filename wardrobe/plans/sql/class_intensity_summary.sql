WITH {curated},
per_image AS (
  SELECT split, label,
         list_sum(flatten(image)) / 784.0 / 255.0 AS b,
         len(list_filter(flatten(image), lambda v: v > 0)) / 784.0 AS ink
  FROM curated)
SELECT split, label, count(*) AS n, avg(b) AS mean_brightness, avg(ink) AS mean_ink,
       min(b) AS min_brightness, max(b) AS max_brightness
FROM per_image GROUP BY split, label
