-- uses: curate_listings
-- The five values of property_type with the highest mean revenue.
SELECT city,
    CAST(row_number() OVER (
        PARTITION BY city ORDER BY round(avg(revenue), 6) DESC NULLS LAST, property_type
    ) AS INTEGER) AS rank,
    property_type, avg(revenue) AS mean_revenue
FROM curate_listings
WHERE property_type IS NOT NULL
GROUP BY city, property_type
QUALIFY rank <= 5
