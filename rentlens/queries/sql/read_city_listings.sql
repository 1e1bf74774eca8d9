-- uses: curate_listings
-- The curated listings of the largest city.
SELECT * FROM curate_listings
WHERE city = (SELECT city FROM listings_raw GROUP BY city ORDER BY count(*) DESC, city LIMIT 1)
