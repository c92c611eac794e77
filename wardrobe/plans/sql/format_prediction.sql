WITH {curated}, {scored:1}
SELECT p.image_id,
       printf(' Prediction: %s | Confidence: %2d%% | Actual: %s', a.class_name,
              CAST(round_even(p.confidence, 0) AS INTEGER), b.class_name) AS line
FROM predicted p JOIN names a ON a.k = p.prediction JOIN names b ON b.k = p.label
