WITH {curated}, {checks}, {requests}
SELECT requester, count(*) AS n_runs,
       count(*) FILTER (WHERE status = 'ok') AS n_ok,
       count(*) FILTER (WHERE status = 'bad_model') AS n_bad_model,
       count(*) FILTER (WHERE status = 'bad_number') AS n_bad_number,
       count(*) FILTER (WHERE status = 'out_of_range') AS n_out_of_range,
       count(*) FILTER (WHERE status = 'ok' AND position = 0) AS n_first
FROM results GROUP BY requester
