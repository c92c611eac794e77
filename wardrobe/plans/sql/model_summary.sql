WITH d AS (SELECT DISTINCT model_id, layer, unit, activation, bias, weights FROM model_weights)
SELECT model_id, layer, count(DISTINCT unit) AS units, CAST(sum(len(weights)) AS BIGINT) AS weights,
       CAST(sum(len(weights)) AS BIGINT) + count(DISTINCT unit) AS parameters
FROM d GROUP BY model_id, layer
