-- First isolates of each patient by result, per site, year, organism and antibiotic.
WITH org AS (
  SELECT DISTINCT t.programstageinstanceid AS id, t.value AS organism FROM trackedentitydatavalue t
  JOIN dataelement f ON f.dataelementid = t.dataelementid AND f.code = 'organism'
  WHERE t.value <> ''),
abx AS (
  SELECT DISTINCT d.dataelementid, d.code
  FROM (SELECT unnest(dataelementids) AS dataelementid FROM dataelementgroup WHERE uid = 'Wb3AbxG9rTe') g
  JOIN dataelement d ON d.dataelementid = g.dataelementid WHERE d.code IS NOT NULL),
res AS (
  SELECT t.programstageinstanceid AS id, abx.code AS antibiotic,
         max(CASE t.value WHEN 'Resistant' THEN 3 WHEN 'Intermediate' THEN 2 ELSE 1 END) AS level
  FROM trackedentitydatavalue t JOIN abx ON abx.dataelementid = t.dataelementid
  WHERE t.value IN ('Resistant', 'Intermediate', 'Susceptible') GROUP BY 1, 2),
ranked AS (
  SELECT org.id, org.organism, e.organisationunitid AS sourceid, CAST(year(e.executiondate) AS INT) AS year,
         row_number() OVER (
           PARTITION BY e.organisationunitid, year(e.executiondate), org.organism,
                        coalesce('patient ' || p.patientid, 'event ' || org.id)
           ORDER BY e.executiondate, org.id) AS place
  FROM org JOIN programstageinstance e ON e.programstageinstanceid = org.id
  LEFT JOIN eventpatient p ON p.programstageinstanceid = org.id
  WHERE e.executiondate IS NOT NULL)
SELECT sourceid, year, organism, antibiotic, count(*) AS tested, count(*) FILTER (level = 3) AS resistant,
       count(*) FILTER (level = 2) AS intermediate, count(*) FILTER (level = 1) AS susceptible,
       count(*) FILTER (level = 1) / count(*) AS susceptible_share
FROM ranked JOIN res ON res.id = ranked.id WHERE place = 1
GROUP BY 1, 2, 3, 4
