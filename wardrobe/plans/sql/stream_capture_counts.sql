WITH v AS (SELECT DISTINCT ON (image_id, ingested_at) * FROM garment_images)
SELECT CAST(timezone('UTC', captured_at) AS DATE) AS capture_date, source, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(captured_at) > 86400000000) AS n_late
FROM v GROUP BY 1, 2
