-- uses: curate_listings
-- One row per curated listing and numeric column.
SELECT city, id, column_name, value
FROM curate_listings
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    host_response_rate, host_acceptance_rate, host_total_listings_count, bedrooms,
    minimum_nights, maximum_nights, availability_30, number_of_reviews, number_of_reviews_ltm,
    number_of_reviews_l30d, review_scores_rating, review_scores_accuracy,
    review_scores_cleanliness, review_scores_checkin, review_scores_communication,
    review_scores_location, review_scores_value, price, price_avg, price_std, beds,
    accommodates, reviews_per_month, availability_60, availability_90, availability_365,
    revenue, booking_rate, price_per_person, accom_per_bed, price_surge_percent,
    price_std_percent
))
