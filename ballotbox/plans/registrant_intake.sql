-- Accepted registrants from successful person documents.
WITH p AS (SELECT * FROM ({flatten_person}) f
           WHERE request_id IN (SELECT request_id FROM person_documents WHERE status = 200)),
v AS (SELECT md5(request_id || ':' || CAST(position AS VARCHAR)) AS id, full_name AS name, gender,
             age, city, state, postcode AS pincode, phone AS phone_number, constituency_id
      FROM p)
SELECT * FROM v
WHERE name IS NOT NULL AND age IS NOT NULL
  AND (gender IS NULL OR gender IN ('male', 'female', 'others'))
  AND coalesce(length(name), 0) <= 255 AND coalesce(length(city), 0) <= 255
  AND coalesce(length(state), 0) <= 255 AND coalesce(length(constituency_id), 0) <= 255
  AND coalesce(length(pincode), 0) <= 10
  AND (phone_number IS NULL OR length(phone_number) = 10)
  AND constituency_id IN (SELECT id FROM constituencies)
