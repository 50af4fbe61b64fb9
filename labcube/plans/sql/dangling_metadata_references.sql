-- Metadata references pointing at no row.
SELECT DISTINCT * FROM (
  SELECT 'categorycombo' AS table_name, categorycomboid AS row_id, 'categoryoptioncomboids' AS column_name, x AS missing_id
  FROM (SELECT categorycomboid, unnest(categoryoptioncomboids) AS x FROM categorycombo)
  WHERE x IS NOT NULL AND x NOT IN (SELECT categoryoptioncomboid FROM categoryoptioncombo)
  UNION ALL
  SELECT 'categoryoptioncombo', categoryoptioncomboid, 'categoryoptionids', x
  FROM (SELECT categoryoptioncomboid, unnest(categoryoptionids) AS x FROM categoryoptioncombo)
  WHERE x IS NOT NULL AND x NOT IN (SELECT categoryoptionid FROM dataelementcategoryoption)
  UNION ALL
  SELECT 'dataelement', dataelementid, 'categorycomboid', categorycomboid FROM dataelement
  WHERE categorycomboid IS NOT NULL AND categorycomboid NOT IN (SELECT categorycomboid FROM categorycombo)
  UNION ALL
  SELECT 'dataelement', dataelementid, 'attributevalueids', x
  FROM (SELECT dataelementid, unnest(attributevalueids) AS x FROM dataelement)
  WHERE x IS NOT NULL AND x NOT IN (SELECT attributevalueid FROM attributevalue)
  UNION ALL
  SELECT 'dataelementcategoryoption', categoryoptionid, 'attributevalueids', x
  FROM (SELECT categoryoptionid, unnest(attributevalueids) AS x FROM dataelementcategoryoption)
  WHERE x IS NOT NULL AND x NOT IN (SELECT attributevalueid FROM attributevalue)
  UNION ALL
  SELECT 'attributevalue', attributevalueid, 'attributeid', attributeid FROM attributevalue
  WHERE attributeid IS NOT NULL AND attributeid NOT IN (SELECT attributeid FROM attribute)
  UNION ALL
  SELECT 'dataelementgroup', dataelementgroupid, 'dataelementids', x
  FROM (SELECT dataelementgroupid, unnest(dataelementids) AS x FROM dataelementgroup)
  WHERE x IS NOT NULL AND x NOT IN (SELECT dataelementid FROM dataelement))
