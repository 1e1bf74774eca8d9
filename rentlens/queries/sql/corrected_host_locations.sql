-- uses: typed_listings
-- Listings and listed prices per host location, after the corrections.
SELECT l.city, coalesce(good_value, host_location) AS host_location,
    count(*) AS listings,
    count(price) AS priced_listings,
    avg(price) AS mean_price
FROM typed_listings l
LEFT JOIN location_fixes f ON l.city = f.city AND host_location = bad_value
WHERE host_location IS NOT NULL
GROUP BY 1, 2
