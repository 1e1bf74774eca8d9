-- Listings by response time.
SELECT city, coalesce(host_response_time, 'response not available') AS host_response_time,
    count(*) AS listings
FROM listings_raw
GROUP BY 1, 2
