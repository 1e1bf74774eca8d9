-- uses: curate_listings
-- Storing as CSV loses nothing.
SELECT * FROM curate_listings
