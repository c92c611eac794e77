WITH {curated}, {scored:1},
blank AS (
  SELECT image_id, label, pr, pc,
         list_transform(x, lambda v, i: CASE WHEN (i - 1) // 112 = pr AND (i - 1) % 28 // 4 = pc THEN 0.0 ELSE v END) AS x
  FROM holdout, range(7) AS a(pr), range(7) AS b(pc)),
blank_hidden AS (
  SELECT image_id, label, pr, pc, list(greatest(0.0, bias + list_dot_product(x, weights)) ORDER BY unit) AS h
  FROM blank, w1 GROUP BY image_id, label, pr, pc),
blank_logits AS (
  SELECT image_id, label, pr, pc, list(bias + list_dot_product(h, weights) ORDER BY unit) AS z
  FROM blank_hidden, w2 GROUP BY image_id, label, pr, pc),
blank_powers AS (SELECT *, list_transform(z, lambda v: exp(v - list_max(z))) AS e FROM blank_logits),
blank_scored AS (
  SELECT image_id, label, pr, pc, list_max(z) + ln(list_sum(e)) - z[label + 1] AS ce,
         list_position(list_transform(e, lambda v: v / list_sum(e)), list_max(e) / list_sum(e)) - 1 AS k
  FROM blank_powers)
SELECT CAST(a.pr AS INTEGER) AS patch_row, CAST(b.pc AS INTEGER) AS patch_col, count(k) AS n, avg(s.ce) AS loss,
       avg(CASE WHEN k = s.label THEN 1.0 WHEN k IS NOT NULL THEN 0.0 END) AS accuracy,
       count(*) FILTER (k <> prediction) AS n_changed
FROM range(7) AS a(pr) CROSS JOIN range(7) AS b(pc)
LEFT JOIN blank_scored s ON s.pr = a.pr AND s.pc = b.pc
LEFT JOIN predicted p USING (image_id)
GROUP BY a.pr, b.pc
