-- One row per element of results of each distinct document.
WITH d AS (SELECT DISTINCT ON (request_id) * FROM person_documents),
e AS (SELECT request_id, constituency_id, unnest(results) AS p,
             unnest(range(1, len(results) + 1)) AS position
      FROM d WHERE results IS NOT NULL AND len(results) > 0)
SELECT request_id, CAST(position AS INTEGER) AS position,
       CASE WHEN p.name.title IS NULL AND p.name.first IS NULL AND p.name.last IS NULL THEN NULL
            ELSE concat_ws(' ', p.name.title, p.name.first, p.name.last) END AS full_name,
       p.name.title AS title, p.name.first AS first, p.name.last AS last, p.gender AS gender,
       p.dob.age AS age, p.location.city AS city, p.location.state AS state,
       p.location.postcode AS postcode, p.phone AS phone, constituency_id
FROM e
