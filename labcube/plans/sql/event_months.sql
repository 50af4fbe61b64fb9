-- Every event's reporting month bounds and yyyyMM label.
SELECT programstageinstanceid, organisationunitid AS sourceid,
       CAST(date_trunc('month', CAST(executiondate AS DATE)) AS DATE) AS startdate,
       CAST(last_day(CAST(executiondate AS DATE)) AS DATE) AS enddate,
       strftime(CAST(executiondate AS DATE), '%Y%m') AS period
FROM programstageinstance
