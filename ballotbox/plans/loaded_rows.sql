-- The registry rows that satisfy every constraint, one table after the other, parents first.
-- An id that occurs on rows that differ is rejected with all its rows.
WITH loaded_parties AS (
  SELECT id, name FROM (SELECT *, count(*) OVER (PARTITION BY id) AS versions
                        FROM (SELECT DISTINCT id, name FROM parties))
  WHERE versions = 1 AND length(id) <= 255 AND length(name) <= 255),
loaded_constituencies AS (
  SELECT id, name, state FROM (SELECT *, count(*) OVER (PARTITION BY id) AS versions
                               FROM (SELECT DISTINCT id, name, state FROM constituencies))
  WHERE versions = 1 AND length(id) <= 255 AND length(name) <= 255 AND length(state) <= 255),
loaded_candidates AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY id) AS versions
                 FROM (SELECT DISTINCT id, name, gender, age, photo_url, party_id, constituency_id
                       FROM candidates)) c
  WHERE versions = 1 AND length(id) <= 255 AND length(name) <= 255 AND age IS NOT NULL
    AND coalesce(gender IN ('male', 'female', 'others'), true)
    AND coalesce(length(photo_url) <= 255, true)
    AND (party_id IS NULL OR party_id IN (SELECT id FROM loaded_parties))
    AND (constituency_id IS NULL OR constituency_id IN (SELECT id FROM loaded_constituencies))),
loaded_voters AS (
  SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY id) AS versions
                 FROM (SELECT DISTINCT id, name, gender, age, city, state, pincode, phone_number,
                              constituency_id FROM voters)) v
  WHERE versions = 1 AND length(id) <= 255 AND length(name) <= 255 AND age IS NOT NULL
    AND coalesce(gender IN ('male', 'female', 'others'), true)
    AND coalesce(length(city) <= 255, true) AND coalesce(length(state) <= 255, true)
    AND coalesce(length(pincode) <= 10, true) AND coalesce(length(phone_number) = 10, true)
    AND (constituency_id IS NULL OR constituency_id IN (SELECT id FROM loaded_constituencies)))
