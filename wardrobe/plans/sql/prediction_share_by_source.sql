WITH {curated}, {scored_all:1},
tot AS (SELECT source, count(*) AS n FROM predicted GROUP BY source),
grid AS (SELECT source, n, k AS class_label FROM tot, names),
pc AS (SELECT source, prediction AS k, count(*) AS c FROM predicted GROUP BY 1, 2),
lc AS (SELECT source, label AS k, count(*) AS c FROM predicted GROUP BY 1, 2)
SELECT g.source, CAST(g.class_label AS INTEGER) AS class_label, coalesce(pc.c, 0) AS n_predicted,
       coalesce(lc.c, 0) AS n_labelled, coalesce(pc.c, 0) / g.n AS predicted_share, coalesce(lc.c, 0) / g.n AS labelled_share
FROM grid g LEFT JOIN pc ON pc.source = g.source AND pc.k = g.class_label
            LEFT JOIN lc ON lc.source = g.source AND lc.k = g.class_label
