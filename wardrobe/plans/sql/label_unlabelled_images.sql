WITH {curated},
unlabelled AS (
  SELECT * FROM latest
  WHERE (label IS NULL OR label NOT BETWEEN 0 AND 9) AND len(image) = 28
    AND len(list_filter(image, lambda r: r IS NULL OR len(r) <> 28)) = 0
    AND len(list_filter(flatten(image), lambda v: v IS NULL OR v < 0 OR v > 255)) = 0),
x AS (SELECT image_id, source, list_transform(flatten(image), lambda v: v / 255.0::DOUBLE) AS x FROM unlabelled),
w AS (SELECT DISTINCT layer, unit, bias, weights FROM model_weights WHERE model_id = 1),
h AS (
  SELECT image_id, source, list(greatest(0.0, bias + list_dot_product(x, weights)) ORDER BY unit) AS h
  FROM x, w WHERE layer = 1 GROUP BY ALL),
z AS (
  SELECT image_id, source, list(bias + list_dot_product(h, weights) ORDER BY unit) AS z
  FROM h, w WHERE layer = 2 GROUP BY ALL),
e AS (SELECT *, list_transform(z, lambda v: exp(v - list_max(z))) AS e FROM z),
p AS (SELECT image_id, source, list_transform(e, lambda v: v / list_sum(e)) AS p FROM e)
SELECT image_id, source, CAST(list_position(p, list_max(p)) - 1 AS INTEGER) AS prediction,
       ['T-shirt/top', 'Trouser', 'Pullover', 'Dress', 'Coat', 'Sandal', 'Shirt', 'Sneaker', 'Bag', 'Ankle boot']
         [list_position(p, list_max(p))] AS predicted_name,
       100 * list_max(p) AS confidence
FROM p
