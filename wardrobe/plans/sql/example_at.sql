WITH {curated},
h AS (SELECT row_number() OVER (ORDER BY image_id) - 1 AS row_idx, image_id, label,
             list_transform(image, lambda r: list_transform(r, lambda v: v / 255.0::DOUBLE)) AS image
      FROM curated WHERE split = 'test'),
n AS (SELECT count(*) AS n FROM h),
req AS (SELECT * FROM (VALUES (0), (-1), (3)) AS t(position))
SELECT CAST(req.position AS BIGINT) AS position, h.row_idx, h.image_id, h.label, h.image
FROM req, n, h WHERE h.row_idx = CASE WHEN req.position < 0 THEN n.n + req.position ELSE req.position END
