WITH {checks}
SELECT model_id, n_rows, problems, usable FROM usable_models
