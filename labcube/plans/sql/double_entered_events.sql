-- Pairs of events of a site and date that share organism and sample and contradict each other in no field.
WITH v AS (
  SELECT DISTINCT t.programstageinstanceid AS id, t.dataelementid AS field, t.value FROM trackedentitydatavalue t WHERE t.value <> ''),
pair AS (
  SELECT a.programstageinstanceid AS a, b.programstageinstanceid AS b
  FROM programstageinstance a JOIN programstageinstance b
    ON a.organisationunitid = b.organisationunitid AND CAST(a.executiondate AS DATE) = CAST(b.executiondate AS DATE)
   AND a.programstageinstanceid < b.programstageinstanceid
  LEFT JOIN eventpatient p ON p.programstageinstanceid = a.programstageinstanceid
  LEFT JOIN eventpatient q ON q.programstageinstanceid = b.programstageinstanceid
  WHERE coalesce(p.patientid = q.patientid, true)),
field AS (
  SELECT a, b, x.field, bool_or(x.value = y.value) AS shared
  FROM pair JOIN v x ON x.id = a JOIN v y ON y.id = b AND y.field = x.field GROUP BY ALL)
SELECT a AS programstageinstanceid, b AS duplicateid, count(*) AS shared_fields
FROM field LEFT JOIN dataelement d ON d.dataelementid = field.field
GROUP BY ALL
HAVING bool_and(shared) AND bool_or(coalesce(d.code = 'organism', false)) AND bool_or(coalesce(d.uid = 'Kq7SmpT2xLa', false))
