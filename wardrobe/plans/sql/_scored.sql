holdout AS (
  SELECT image_id, label, source, list_transform(flatten(image), lambda v: v / 255.0::DOUBLE) AS x
  FROM curated {holdout_filter}),
w1 AS (SELECT DISTINCT unit, bias, weights FROM model_weights WHERE model_id = {model_id} AND layer = 1),
w2 AS (SELECT DISTINCT unit, bias, weights FROM model_weights WHERE model_id = {model_id} AND layer = 2),
hidden AS (
  SELECT h.image_id, list(greatest(0.0, w1.bias + list_dot_product(h.x, w1.weights)) ORDER BY w1.unit) AS hid
  FROM holdout h, w1 GROUP BY h.image_id),
logit_rows AS (
  SELECT hd.image_id, list(w2.bias + list_dot_product(hd.hid, w2.weights) ORDER BY w2.unit) AS z
  FROM hidden hd, w2 GROUP BY hd.image_id),
scored AS (
  SELECT h.image_id, h.label, h.source, l.z,
         list_max(l.z) AS m,
         list_transform(l.z, lambda v: exp(v - list_max(l.z))) AS e
  FROM holdout h JOIN logit_rows l USING (image_id)),
probs AS (
  SELECT image_id, label, source, z, m,
         list_transform(e, lambda v: v / list_sum(e)) AS p,
         m + ln(list_sum(e)) - z[label + 1] AS ce
  FROM scored),
predicted AS (
  SELECT *, CAST(list_position(p, list_max(p)) - 1 AS INTEGER) AS prediction, 100 * list_max(p) AS confidence
  FROM probs),
names AS (SELECT * FROM (VALUES
  (0, 'T-shirt/top'), (1, 'Trouser'), (2, 'Pullover'), (3, 'Dress'), (4, 'Coat'),
  (5, 'Sandal'), (6, 'Shirt'), (7, 'Sneaker'), (8, 'Bag'), (9, 'Ankle boot')) AS t(k, class_name))
