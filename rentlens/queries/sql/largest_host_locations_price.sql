-- uses: corrected_host_locations
-- The five host locations with the most priced listings.
SELECT city,
    CAST(row_number() OVER (
        PARTITION BY city ORDER BY priced_listings DESC, host_location
    ) AS INTEGER) AS rank,
    host_location, priced_listings, mean_price
FROM corrected_host_locations
QUALIFY rank <= 5
