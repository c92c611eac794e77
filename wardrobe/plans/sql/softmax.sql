WITH {curated}, {scored:1}
SELECT image_id, p AS probabilities FROM predicted
