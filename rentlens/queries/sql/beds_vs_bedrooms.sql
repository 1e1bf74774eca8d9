-- Listings per pair of beds and bedrooms, with the city's correlation.
SELECT city, beds, bedrooms, count(*) AS listings,
    if(isfinite(min(strength)), min(strength), NULL) AS correlation
FROM (
    SELECT city, beds, bedrooms, corr(beds, bedrooms) OVER (PARTITION BY city) AS strength
    FROM listings_raw
    WHERE isfinite(beds) AND isfinite(bedrooms)
)
GROUP BY city, beds, bedrooms
