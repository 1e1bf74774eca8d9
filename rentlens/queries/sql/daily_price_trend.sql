-- uses: typed_nights
-- Mean price per city and day, with a 95% band.
SELECT city, night,
    count(price) AS n,
    avg(price) AS mean_price,
    avg(price) - 1.96 * stddev_samp(price) / sqrt(count(price)) AS band_low,
    avg(price) + 1.96 * stddev_samp(price) / sqrt(count(price)) AS band_high
FROM typed_nights
WHERE night IS NOT NULL
GROUP BY ALL
