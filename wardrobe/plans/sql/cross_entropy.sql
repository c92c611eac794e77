WITH {curated}, {scored:1}
SELECT count(*) AS n, avg(ce) AS loss FROM predicted
