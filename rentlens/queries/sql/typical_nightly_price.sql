-- uses: typed_nights
-- The most frequent, median and highest price per city.
SELECT city,
    first(price ORDER BY nights DESC, price) AS mode_price,
    max(nights) AS mode_nights,
    median(price) AS median_price,
    max(price) AS max_price
FROM (
    SELECT city, price, count(*) OVER (PARTITION BY city, price) AS nights
    FROM typed_nights
    WHERE price IS NOT NULL
)
GROUP BY city
