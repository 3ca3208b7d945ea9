-- Names carried by two or more distinct constituency ids.
SELECT name, count(DISTINCT id) AS constituency_count, count(DISTINCT state) AS state_count,
       list_sort(list(DISTINCT id)) AS ids
FROM constituencies GROUP BY name HAVING count(DISTINCT id) >= 2
