-- Distinct cells listed in combo 102161 that contain option 101602.
SELECT coc.name AS cell_name, coc.uid AS cell_uid, o.uid AS option_uid, o.name AS option_name, cc.name AS combo_name
FROM (SELECT DISTINCT name, unnest(categoryoptioncomboids) AS cocid FROM categorycombo WHERE categorycomboid = 102161) cc
JOIN categoryoptioncombo coc ON coc.categoryoptioncomboid = cc.cocid AND list_contains(coc.categoryoptionids, 101602)
JOIN dataelementcategoryoption o ON o.categoryoptionid = 101602
