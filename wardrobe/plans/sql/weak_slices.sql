WITH {curated}, {scored:2},
traits AS (
  SELECT c.source, c.label, strftime(c.captured_at AT TIME ZONE 'UTC', '%Y-%m') AS capture_month,
         c.ingested_at > c.captured_at + INTERVAL 24 HOURS AS late,
         CAST(10 * list_sum(flatten(c.image)) // 199920 AS INTEGER) AS brightness_band, ce, prediction
  FROM predicted JOIN curated c USING (image_id)),
slices AS (
  SELECT source, label, capture_month, late, brightness_band,
         grouping(source, label, capture_month, late, brightness_band) AS free,
         count(*) AS n, avg(ce) AS loss, avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
  FROM traits GROUP BY CUBE (source, label, capture_month, late, brightness_band)),
weak AS (
  SELECT s.* FROM slices s, (SELECT * FROM slices WHERE free = 31) a
  WHERE s.free < 31 AND s.n >= 10 AND s.n >= 0.01 * a.n AND s.loss >= 1.5 * a.loss)
SELECT source, label, capture_month, late, brightness_band, n, loss, accuracy FROM weak w
WHERE NOT EXISTS (
  SELECT 1 FROM weak v WHERE v.free <> w.free
    AND (v.source IS NULL OR v.source = w.source) AND (v.label IS NULL OR v.label = w.label)
    AND (v.capture_month IS NULL OR v.capture_month = w.capture_month) AND (v.late IS NULL OR v.late = w.late)
    AND (v.brightness_band IS NULL OR v.brightness_band = w.brightness_band))
