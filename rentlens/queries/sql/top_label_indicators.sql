-- uses: curate_listings
-- Indicators of each city's commonest labels.
WITH cells AS (
    SELECT city, id, name, label FROM curate_listings
    UNPIVOT INCLUDE NULLS (label FOR name IN (
        host_location, host_neighbourhood, property_type, bathrooms_text, neighbourhood
    ))
), kept AS (
    SELECT city, name, label FROM cells
    WHERE label IS NOT NULL
    GROUP BY city, name, label
    QUALIFY row_number() OVER (PARTITION BY city, name ORDER BY count(*) DESC, label)
        <= CASE name WHEN 'host_neighbourhood' THEN 10 WHEN 'bathrooms_text' THEN 7 ELSE 5 END
)
SELECT city, id, name || '=' || kept.label AS feature,
    CAST(cells.label IS NOT DISTINCT FROM kept.label AS INTEGER) AS value
FROM cells JOIN kept USING (city, name)
