-- Events whose organism value equals some data element's code; one row per (event, value).
WITH k AS (
  SELECT DISTINCT t.programstageinstanceid, t.value
  FROM trackedentitydatavalue t
  JOIN dataelement f ON f.dataelementid = t.dataelementid AND f.code = 'organism'
  WHERE t.value IS NOT NULL AND t.value <> ''
    AND t.value IN (SELECT code FROM dataelement WHERE code IS NOT NULL))
SELECT k.programstageinstanceid, strftime(CAST(p.executiondate AS DATE), '%Y%m') AS period,
       p.organisationunitid AS sourceid
FROM k JOIN programstageinstance p ON p.programstageinstanceid = k.programstageinstanceid
