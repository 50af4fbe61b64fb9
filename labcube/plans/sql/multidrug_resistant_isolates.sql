-- Isolates resistant to three or more antibiotics.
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
  WHERE t.value IN ('Resistant', 'Intermediate', 'Susceptible') GROUP BY 1, 2)
SELECT e.programstageinstanceid, org.organism, e.organisationunitid AS sourceid, e.executiondate,
       p.resistant, p.tested
FROM (SELECT id, list(antibiotic ORDER BY antibiotic) FILTER (level = 3) AS resistant, count(*) AS tested
      FROM res GROUP BY id HAVING count(*) FILTER (level = 3) >= 3) p
JOIN org ON org.id = p.id
JOIN programstageinstance e ON e.programstageinstanceid = p.id
