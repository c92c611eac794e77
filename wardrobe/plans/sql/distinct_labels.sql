WITH {curated}
SELECT DISTINCT label FROM curated WHERE split = 'train' ORDER BY label
