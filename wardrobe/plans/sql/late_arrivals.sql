WITH v AS (SELECT DISTINCT ON (image_id, ingested_at) * FROM garment_images),
l AS (SELECT source, strftime(timezone('UTC', captured_at), '%Y-%m') AS capture_month,
             (epoch_us(ingested_at) - epoch_us(captured_at)) / 3600000000.0 AS lag FROM v)
SELECT source, capture_month, count(*) AS n_rows, count(*) FILTER (WHERE lag > 24) AS n_late, max(lag) AS max_lag_hours
FROM l GROUP BY source, capture_month
