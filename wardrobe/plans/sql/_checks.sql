copies AS (
  SELECT model_id, layer, unit, activation, bias, weights, count(*) AS copies
  FROM model_weights GROUP BY ALL),
per_unit AS (
  SELECT model_id, layer, unit, count(*) AS versions, max(copies) AS max_copies,
         bool_and(CASE WHEN layer = 1 THEN len(weights) = 784 WHEN layer = 2 THEN len(weights) = 128 ELSE true END) AS width_ok,
         bool_and(CASE WHEN layer = 1 THEN coalesce(activation = 'relu', false)
                       WHEN layer = 2 THEN coalesce(activation = 'linear', false) ELSE true END) AS act_ok,
         bool_and(isfinite(bias) AND coalesce(len(list_filter(weights, lambda w: NOT isfinite(w))) = 0, false)) AS finite
  FROM copies GROUP BY ALL),
per_model AS (
  SELECT model_id, sum(versions) AS n_rows, max(max_copies) AS max_copies,
         count(*) FILTER (WHERE (layer = 1 AND unit BETWEEN 0 AND 127) OR (layer = 2 AND unit BETWEEN 0 AND 9)) AS expected_units,
         bool_or(NOT ((layer = 1 AND unit BETWEEN 0 AND 127) OR (layer = 2 AND unit BETWEEN 0 AND 9)) OR versions > 1) AS extra,
         bool_and(width_ok) AS width_ok, bool_and(act_ok) AS act_ok, bool_and(finite) AS finite
  FROM per_unit GROUP BY model_id),
checks AS (
  SELECT model_id, CAST(n_rows AS BIGINT) AS n_rows,
         list_sort(list_filter([
           CASE WHEN NOT act_ok THEN 'bad_activation' END,
           CASE WHEN NOT width_ok THEN 'bad_width' END,
           CASE WHEN extra THEN 'extra_unit' END,
           CASE WHEN expected_units < 138 THEN 'missing_unit' END,
           CASE WHEN NOT finite THEN 'not_finite' END,
           CASE WHEN max_copies > 1 THEN 'repeated_unit' END], lambda c: c IS NOT NULL)) AS problems
  FROM per_model),
usable_models AS (
  SELECT *, len(list_filter(problems, lambda c: c <> 'repeated_unit')) = 0 AS usable FROM checks)
