-- Tested and resistant events per organism value, antibiotic code and month.
WITH ev AS (
  SELECT programstageinstanceid, CAST(date_trunc('month', CAST(executiondate AS DATE)) AS DATE) AS startdate
  FROM programstageinstance WHERE executiondate IS NOT NULL),
org AS (
  SELECT DISTINCT t.programstageinstanceid, t.value AS organism FROM trackedentitydatavalue t
  JOIN dataelement f ON f.dataelementid = t.dataelementid AND f.code = 'organism'
  WHERE t.value IS NOT NULL AND t.value <> ''),
abx AS (
  SELECT DISTINCT g.dataelementid, d.code
  FROM (SELECT unnest(dataelementids) AS dataelementid FROM dataelementgroup WHERE uid = 'Wb3AbxG9rTe') g
  JOIN dataelement d ON d.dataelementid = g.dataelementid),
res AS (
  SELECT t.programstageinstanceid, abx.code AS antibiotic, max(CASE WHEN t.value = 'Resistant' THEN 1 ELSE 0 END) AS r
  FROM trackedentitydatavalue t JOIN abx ON abx.dataelementid = t.dataelementid
  WHERE t.value IN ('Resistant', 'Intermediate', 'Susceptible')
  GROUP BY 1, 2)
SELECT org.organism, res.antibiotic, ev.startdate, count(*) AS tested, CAST(sum(res.r) AS BIGINT) AS resistant,
       CAST(sum(res.r) AS DOUBLE) / count(*) AS share
FROM res JOIN org ON org.programstageinstanceid = res.programstageinstanceid
JOIN ev ON ev.programstageinstanceid = res.programstageinstanceid
GROUP BY 1, 2, 3
