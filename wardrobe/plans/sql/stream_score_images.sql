WITH {curated}, {scored_all:1}
SELECT p.image_id, c.split, p.label, p.prediction, p.confidence, n.class_name AS predicted_name, c.ingested_at
FROM predicted p JOIN curated c USING (image_id) JOIN names n ON n.k = p.prediction
