-- Option set of every (combo, cell) where the combo lists the cell and both exist.
SELECT DISTINCT cc.categorycomboid, coc.categoryoptioncomboid,
       list_sort(list_distinct(coc.categoryoptionids)) AS categoryoptionids, cc.name AS combo_name
FROM (SELECT categorycomboid, name, unnest(categoryoptioncomboids) AS cocid FROM categorycombo) cc
JOIN categoryoptioncombo coc ON coc.categoryoptioncomboid = cc.cocid
