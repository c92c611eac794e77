WITH {curated}, {scored:1}
SELECT image_id, prediction FROM predicted
