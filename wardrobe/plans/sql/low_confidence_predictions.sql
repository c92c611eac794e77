WITH {curated}, {scored:2}
SELECT image_id, label, prediction, confidence,
       (list_sort(p, 'DESC')[1] - list_sort(p, 'DESC')[2]) * 100 AS margin
FROM predicted WHERE confidence < 60
