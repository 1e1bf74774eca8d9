-- uses: curate_listings
-- The five values of neighbourhood with the highest mean revenue.
SELECT city,
    CAST(row_number() OVER (
        PARTITION BY city ORDER BY round(avg(revenue), 6) DESC NULLS LAST, neighbourhood
    ) AS INTEGER) AS rank,
    neighbourhood, avg(revenue) AS mean_revenue
FROM curate_listings
WHERE neighbourhood IS NOT NULL
GROUP BY city, neighbourhood
QUALIFY rank <= 5
