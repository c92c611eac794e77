WITH {curated}
SELECT split, count(*) AS n_images,
       CAST(min(list_min(flatten(image))) AS INTEGER) AS min_pixel,
       CAST(max(list_max(flatten(image))) AS INTEGER) AS max_pixel,
       min(list_min(flatten(image))) / 255.0 AS min_scaled,
       max(list_max(flatten(image))) / 255.0 AS max_scaled
FROM curated GROUP BY split
