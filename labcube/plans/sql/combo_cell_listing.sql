-- Every cell entry of combo 102161 times each option entry of that cell, repeats kept.
WITH cc AS (SELECT name AS combo_name, unnest(categoryoptioncomboids) AS cocid FROM categorycombo WHERE categorycomboid = 102161),
cells AS (
  SELECT coc.name AS cell_name, coc.uid AS cell_uid, cc.combo_name, unnest(coc.categoryoptionids) AS optid
  FROM cc JOIN categoryoptioncombo coc ON coc.categoryoptioncomboid = cc.cocid)
SELECT cells.cell_name, cells.cell_uid, cells.combo_name, o.name AS option_name
FROM cells JOIN dataelementcategoryoption o ON o.categoryoptionid = cells.optid
