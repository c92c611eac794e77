WITH {curated}, {scored:1}
SELECT p.image_id, p.prediction, a.class_name AS predicted_name, p.label, b.class_name AS actual_name
FROM predicted p JOIN names a ON a.k = p.prediction JOIN names b ON b.k = p.label
