-- uses: unfilled_listings, city_modes
-- Gaps and fill values per city and column.
SELECT city, column_name, count(*) - count(value) AS gaps,
    avg(value) AS fill_number, NULL AS fill_text
FROM unfilled_listings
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
GROUP BY city, column_name
UNION ALL
SELECT city, column_name, count(*) - count(value), NULL,
    CASE column_name
        WHEN 'host_is_superhost' THEN min(usual_host_is_superhost)
        WHEN 'bathrooms_text' THEN min(usual_bathrooms_text)
        WHEN 'host_response_time' THEN 'response not available'
        ELSE replace(column_name, '_', ' ') || ' not available'
    END
FROM (SELECT * FROM listings_raw JOIN city_modes USING (city))
UNPIVOT INCLUDE NULLS (value FOR column_name IN (
    host_is_superhost, bathrooms_text,
    host_location, host_response_time, host_neighbourhood, neighbourhood
))
GROUP BY city, column_name
