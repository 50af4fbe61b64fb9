-- Ten most frequent raw values of every field, ties by value.
WITH c AS (SELECT dataelementid, value, count(*) AS rows FROM trackedentitydatavalue WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY dataelementid ORDER BY rows DESC, value ASC) AS INTEGER) AS rank FROM c)
SELECT dataelementid, rank, value, rows FROM r WHERE rank <= 10
