-- uses: curate_listings
-- Rating against outcomes per listing.
SELECT city, id, review_scores_rating, revenue, booking_rate FROM curate_listings
