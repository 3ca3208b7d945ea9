-- Page 3 of 20 voters in full-row order, NULLs first.
SELECT * FROM (
    SELECT row_number() OVER (ORDER BY id NULLS FIRST, name NULLS FIRST, gender NULLS FIRST,
                                       age NULLS FIRST, city NULLS FIRST, state NULLS FIRST,
                                       pincode NULLS FIRST, phone_number NULLS FIRST,
                                       constituency_id NULLS FIRST) AS position, *
    FROM voters)
WHERE position BETWEEN 41 AND 60
