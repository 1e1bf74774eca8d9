-- uses: curate_listings
-- Indicators of all labels but each column's first.
WITH cells AS (
    SELECT city, id, name, label FROM curate_listings
    UNPIVOT INCLUDE NULLS (label FOR name IN (
        host_response_time, host_is_superhost, host_verifications, host_identity_verified,
        room_type, has_availability, instant_bookable
    ))
), kept AS (
    SELECT city, name, label FROM cells
    WHERE label IS NOT NULL
    GROUP BY city, name, label
    QUALIFY row_number() OVER (PARTITION BY city, name ORDER BY label) > 1
)
SELECT city, id, name || '=' || kept.label AS feature,
    CAST(cells.label IS NOT DISTINCT FROM kept.label AS INTEGER) AS value
FROM cells JOIN kept USING (city, name)
