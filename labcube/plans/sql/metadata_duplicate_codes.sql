-- Codes held by two or more elements or options.
SELECT 'dataelement' AS table_name, code, list_sort(list(dataelementid)) AS ids, count(*) AS n
FROM dataelement WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2
UNION ALL
SELECT 'dataelementcategoryoption', code, list_sort(list(categoryoptionid)), count(*)
FROM dataelementcategoryoption WHERE code IS NOT NULL GROUP BY code HAVING count(*) >= 2
