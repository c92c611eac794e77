WITH {curated}, {scored:1}
SELECT image_id, label, z AS logits, p AS probabilities, prediction, confidence FROM predicted
