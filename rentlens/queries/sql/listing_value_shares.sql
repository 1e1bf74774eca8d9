-- Counts and shares of five categories.
SELECT city, column_name, value, count(*) AS listings,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY city, column_name) AS share_percent
FROM (
    SELECT city, host_is_superhost, host_verifications, host_identity_verified, room_type,
        coalesce(host_response_time, 'Not available') AS host_response_time
    FROM listings_raw
)
UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (city))))
GROUP BY city, column_name, value
