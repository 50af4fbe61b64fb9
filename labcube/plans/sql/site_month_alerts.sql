-- Site-months with at least 3 patients and more than mean + 3 standard deviations of the 12 months before.
WITH ev AS (
  SELECT programstageinstanceid AS id, organisationunitid AS sourceid, CAST(date_trunc('month', executiondate) AS DATE) AS startdate
  FROM programstageinstance WHERE executiondate IS NOT NULL),
counts AS (
  SELECT ev.sourceid, t.value AS organism, ev.startdate,
         count(DISTINCT coalesce('patient ' || p.patientid, 'event ' || ev.id)) AS patients
  FROM ev JOIN trackedentitydatavalue t ON t.programstageinstanceid = ev.id AND t.value <> ''
  JOIN dataelement f ON f.dataelementid = t.dataelementid AND f.code = 'organism'
  LEFT JOIN eventpatient p ON p.programstageinstanceid = ev.id
  GROUP BY 1, 2, 3),
judged AS (
  SELECT c.sourceid, c.organism, c.startdate, c.patients, avg(coalesce(b.patients, 0)) AS baseline_mean,
         stddev_samp(coalesce(b.patients, 0)) AS baseline_sd
  FROM counts c CROSS JOIN range(1, 13) AS back(n)
  LEFT JOIN counts b ON b.sourceid = c.sourceid AND b.organism = c.organism
       AND b.startdate = CAST(c.startdate - to_months(CAST(back.n AS INT)) AS DATE)
  WHERE c.patients >= 3
  GROUP BY 1, 2, 3, 4)
SELECT * FROM judged j
WHERE patients > baseline_mean + 3 * baseline_sd + 1e-9 AND EXISTS (
  SELECT 1 FROM ev WHERE ev.sourceid = j.sourceid
  AND ev.startdate >= j.startdate - INTERVAL 24 MONTH AND ev.startdate < j.startdate - INTERVAL 12 MONTH)
