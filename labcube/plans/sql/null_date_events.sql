-- Events without a specimen date per site, with their value rows.
SELECT p.organisationunitid AS sourceid, count(*) AS events, CAST(coalesce(sum(n.n), 0) AS BIGINT) AS value_rows
FROM programstageinstance p
LEFT JOIN (SELECT programstageinstanceid, count(*) AS n FROM trackedentitydatavalue GROUP BY 1) n
  ON n.programstageinstanceid = p.programstageinstanceid
WHERE p.executiondate IS NULL
GROUP BY 1
