WITH {curated}, {scored:2},
pos AS (SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS row_idx FROM holdout)
SELECT p.image_id, pos.row_idx, p.label, p.prediction, p.confidence,
       printf(' Prediction: %s | Confidence: %2d%% | Actual: %s', a.class_name,
              CAST(round_even(p.confidence, 0) AS INTEGER), b.class_name) AS line
FROM predicted p JOIN pos USING (image_id) JOIN names a ON a.k = p.prediction JOIN names b ON b.k = p.label
WHERE p.prediction <> p.label
