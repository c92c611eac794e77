WITH {curated},
c AS (SELECT label, count(*) FILTER (WHERE split = 'train') AS n_train, count(*) FILTER (WHERE split = 'test') AS n_test
      FROM curated GROUP BY label)
SELECT label, n_train, n_test, n_train / sum(n_train) OVER () AS train_share, n_test / sum(n_test) OVER () AS test_share,
       n_test / sum(n_test) OVER () - n_train / sum(n_train) OVER () AS share_gap
FROM c
