-- First isolates covered by each antibiotic or pair of antibiotics, per specimen type and ward.
WITH org AS (
  SELECT DISTINCT t.programstageinstanceid AS id, t.value AS organism FROM trackedentitydatavalue t
  JOIN dataelement f ON f.dataelementid = t.dataelementid AND f.code = 'organism' WHERE t.value <> ''),
res AS (
  SELECT t.programstageinstanceid AS id, d.code AS antibiotic, bool_and(t.value = 'Susceptible') AS susceptible
  FROM trackedentitydatavalue t JOIN dataelement d ON d.dataelementid = t.dataelementid AND d.code IS NOT NULL
  WHERE t.value IN ('Resistant', 'Intermediate', 'Susceptible')
    AND t.dataelementid IN (SELECT unnest(dataelementids) FROM dataelementgroup WHERE uid = 'Wb3AbxG9rTe')
  GROUP BY ALL),
isolate AS (
  SELECT org.id, org.organism FROM org JOIN programstageinstance e ON e.programstageinstanceid = org.id
  LEFT JOIN eventpatient p ON p.programstageinstanceid = org.id
  WHERE e.executiondate IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY e.organisationunitid, year(e.executiondate), org.organism, coalesce('patient ' || p.patientid, 'event ' || org.id)
    ORDER BY e.executiondate, org.id) = 1),
known AS (
  SELECT DISTINCT t.programstageinstanceid AS id, f.uid, f.code, t.value FROM trackedentitydatavalue t
  JOIN dataelement f ON f.dataelementid = t.dataelementid WHERE t.value <> '' AND t.value IN (SELECT code FROM dataelementcategoryoption)),
place AS (
  SELECT DISTINCT s.id, s.value AS sample, w.value AS ward FROM known s JOIN known w ON w.id = s.id
  WHERE s.uid = 'Kq7SmpT2xLa' AND w.code = 'WARD_TYPE'),
regimen AS (
  SELECT id, antibiotic, NULL AS second_antibiotic, susceptible AS covers FROM res
  UNION ALL
  SELECT a.id, a.antibiotic, b.antibiotic, a.susceptible OR b.susceptible FROM res a JOIN res b ON b.id = a.id AND a.antibiotic < b.antibiotic)
SELECT sample, ward, antibiotic, second_antibiotic, count(*) AS tested, count(*) FILTER (covers) AS covered,
       count(*) FILTER (covers) / count(*) AS coverage
FROM isolate JOIN place USING (id) JOIN regimen USING (id)
GROUP BY ALL
