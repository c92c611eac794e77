WITH {curated},
counts AS (SELECT split, label, count(*) AS n FROM curated GROUP BY split, label)
SELECT split, label, n, n / sum(n) OVER (PARTITION BY split) AS share FROM counts
