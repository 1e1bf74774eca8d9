-- The first and last five calendar rows of each city.
SELECT city, side, CAST(place AS INTEGER) AS rank,
    listing_id, "date", available, price, adjusted_price
FROM (
    SELECT *,
        row_number() OVER (
            PARTITION BY city ORDER BY listing_id, "date", available, price, adjusted_price
        ) AS "first",
        count(*) OVER (PARTITION BY city) + 1 - "first" AS "last"
    FROM calendar_raw
)
UNPIVOT (place FOR side IN ("first", "last"))
WHERE place <= 5
