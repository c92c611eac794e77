WITH {curated}, {scored:1}
SELECT strftime(timezone('UTC', c.captured_at), '%Y-%m') AS capture_month, count(*) AS n,
       sum(CASE WHEN p.prediction = p.label THEN 1 ELSE 0 END) / count(*) AS accuracy, avg(p.ce) AS loss
FROM predicted p JOIN curated c USING (image_id) GROUP BY 1
