WITH {curated}, {scored:1}
SELECT image_id, confidence FROM predicted
