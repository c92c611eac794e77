WITH {curated}
SELECT split, count(*) AS n_images, count(label) AS n_labels FROM curated GROUP BY split
