WITH {curated}
SELECT image_id, label, image FROM curated WHERE split = 'test'
