WITH {curated}, {scored_all:1}
SELECT p.image_id, c.split, c.source, p.label, a.class_name AS label_name, p.prediction,
       b.class_name AS predicted_name, p.confidence
FROM predicted p JOIN curated c USING (image_id) JOIN names a ON a.k = p.label JOIN names b ON b.k = p.prediction
WHERE p.prediction <> p.label AND p.confidence >= 95
