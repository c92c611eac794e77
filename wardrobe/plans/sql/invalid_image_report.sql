WITH {curated}
SELECT source, reason, count(*) AS n FROM checked WHERE reason IS NOT NULL GROUP BY source, reason
