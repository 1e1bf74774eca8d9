-- uses: corrected_host_locations
-- The five commonest host locations.
SELECT city,
    CAST(row_number() OVER (
        PARTITION BY city ORDER BY listings DESC, host_location
    ) AS INTEGER) AS rank,
    host_location, listings
FROM corrected_host_locations
QUALIFY rank <= 5
