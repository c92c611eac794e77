WITH {curated}, {checks}, {requests}
SELECT run_id, model_id, status, position, image_id, line FROM results
