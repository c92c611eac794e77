WITH {curated}, {scored:1},
c AS (SELECT label, prediction, count(*) AS n FROM predicted GROUP BY label, prediction),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY label) AS share_of_label FROM c)
SELECT s.label, a.class_name, s.prediction, b.class_name AS predicted_name, s.n, s.share_of_label
FROM s JOIN names a ON a.k = s.label JOIN names b ON b.k = s.prediction
WHERE s.label <> s.prediction
