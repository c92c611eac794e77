WITH {curated}, {scored:1}
SELECT image_id, hid AS hidden FROM hidden
