-- The commonest raw values of four columns.
SELECT city, column_name,
    CAST(row_number() OVER (
        PARTITION BY city, column_name ORDER BY count(*) DESC, value
    ) AS INTEGER) AS rank,
    value, count(*) AS listings
FROM (
    SELECT city, host_neighbourhood, property_type,
        coalesce(host_response_rate, 'unknown') AS host_response_rate,
        coalesce(host_acceptance_rate, 'Not available') AS host_acceptance_rate
    FROM listings_raw
)
UNPIVOT (value FOR column_name IN (COLUMNS(* EXCLUDE (city))))
GROUP BY city, column_name, value
QUALIFY rank <= if(column_name = 'property_type', 10, 5)
