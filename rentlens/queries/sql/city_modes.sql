-- The commonest value of the two mode-filled columns; ties go to the smallest.
SELECT city,
    first(value ORDER BY n DESC, value) FILTER (name = 'host_is_superhost' AND value IS NOT NULL)
        AS usual_host_is_superhost,
    first(value ORDER BY n DESC, value) FILTER (name = 'bathrooms_text' AND value IS NOT NULL)
        AS usual_bathrooms_text
FROM (
    SELECT city, name, value, count(*) AS n
    FROM (SELECT city, host_is_superhost, bathrooms_text FROM listings_raw)
    UNPIVOT INCLUDE NULLS (value FOR name IN (host_is_superhost, bathrooms_text))
    GROUP BY ALL
)
GROUP BY city
