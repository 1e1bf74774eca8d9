-- uses: typed_listings
-- Pairwise correlations of the review measures and the listed price.
WITH cells AS (
    SELECT * FROM (SELECT city, id, price, COLUMNS('^review') FROM typed_listings)
    UNPIVOT INCLUDE NULLS (value FOR name IN (COLUMNS(* EXCLUDE (city, id))))
)
SELECT city, a.name AS column_a, b.name AS column_b,
    count(a.value + b.value) AS pairs,
    if(isfinite(corr(a.value, b.value)), corr(a.value, b.value), NULL) AS correlation
FROM cells a JOIN cells b USING (city, id)
GROUP BY ALL
