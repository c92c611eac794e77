runs AS (SELECT DISTINCT ON (run_id) * FROM prediction_runs),
hpos AS (SELECT image_id, label, row_number() OVER (ORDER BY image_id) - 1 AS row_idx FROM curated WHERE split = 'test'),
hn AS (SELECT count(*) AS n FROM hpos),
parsed AS (
  SELECT r.*, regexp_replace(r.image_number, '^\s+|\s+$', '', 'g') AS t, u.usable
  FROM runs r LEFT JOIN usable_models u ON u.model_id = r.model_id),
valued AS (
  SELECT *, t IS NOT NULL AND regexp_full_match(t, '[+-]?[0-9]+') AS ok,
         TRY_CAST(t AS HUGEINT) AS v FROM parsed),
resolved AS (
  SELECT valued.*, CASE WHEN v < 0 THEN v + hn.n ELSE v END AS pos, hn.n FROM valued, hn),
assessed AS (
  SELECT *, CASE WHEN model_id IS NULL OR NOT coalesce(usable, false) THEN 'bad_model'
                 WHEN NOT ok THEN 'bad_number'
                 WHEN pos IS NULL OR pos < 0 OR pos >= n THEN 'out_of_range'
                 ELSE 'ok' END AS status FROM resolved),
lines AS (
  SELECT * FROM (WITH {scored:1}
    SELECT 1 AS model_id, p.image_id, printf(' Prediction: %s | Confidence: %2d%% | Actual: %s', a.class_name,
           CAST(round_even(p.confidence, 0) AS INTEGER), b.class_name) AS line
    FROM predicted p JOIN names a ON a.k = p.prediction JOIN names b ON b.k = p.label)
  UNION ALL
  SELECT * FROM (WITH {scored:2}
    SELECT 2 AS model_id, p.image_id, printf(' Prediction: %s | Confidence: %2d%% | Actual: %s', a.class_name,
           CAST(round_even(p.confidence, 0) AS INTEGER), b.class_name) AS line
    FROM predicted p JOIN names a ON a.k = p.prediction JOIN names b ON b.k = p.label)),
results AS (
  SELECT j.run_id, j.model_id, j.status, j.requester,
         CASE WHEN j.status = 'ok' THEN CAST(j.pos AS BIGINT) END AS position,
         CASE WHEN j.status = 'ok' THEN h.image_id END AS image_id,
         CASE WHEN j.status = 'ok' THEN l.line END AS line
  FROM assessed j
  LEFT JOIN hpos h ON j.status = 'ok' AND h.row_idx = j.pos
  LEFT JOIN lines l ON j.status = 'ok' AND l.model_id = j.model_id AND l.image_id = h.image_id)
