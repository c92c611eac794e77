WITH {curated}, {scored:1}
SELECT label, prediction, count(*) AS n FROM predicted GROUP BY label, prediction
