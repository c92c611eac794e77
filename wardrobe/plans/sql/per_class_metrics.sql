WITH {curated}, {scored:1},
by_label AS (SELECT label AS k, count(*) AS support, sum(CASE WHEN prediction = label THEN 1 ELSE 0 END) AS tp
             FROM predicted GROUP BY label),
by_pred AS (SELECT prediction AS k, count(*) AS predicted FROM predicted GROUP BY prediction),
m AS (
  SELECT CAST(n.k AS INTEGER) AS label, n.class_name, coalesce(l.support, 0) AS support,
         coalesce(p.predicted, 0) AS predicted, CAST(coalesce(l.tp, 0) AS BIGINT) AS true_positives
  FROM names n LEFT JOIN by_label l ON l.k = n.k LEFT JOIN by_pred p ON p.k = n.k),
r AS (
  SELECT *, CASE WHEN predicted > 0 THEN true_positives / predicted END AS precision,
            CASE WHEN support > 0 THEN true_positives / support END AS recall FROM m)
SELECT label, class_name, support, predicted, true_positives, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) END AS f1
FROM r
