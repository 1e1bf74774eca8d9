-- uses: unfilled_listings, city_modes
-- The curated table: gaps take the city's mean, its mode or a label.
SELECT city, id,
    coalesce(host_location, 'host location not available') AS host_location,
    coalesce(host_response_time, 'response not available') AS host_response_time,
    coalesce(host_response_rate, avg(host_response_rate) OVER by_city) AS host_response_rate,
    coalesce(host_acceptance_rate, avg(host_acceptance_rate) OVER by_city)
        AS host_acceptance_rate,
    coalesce(host_is_superhost, usual_host_is_superhost) AS host_is_superhost,
    coalesce(host_neighbourhood, 'host neighbourhood not available') AS host_neighbourhood,
    coalesce(host_total_listings_count, avg(host_total_listings_count) OVER by_city)
        AS host_total_listings_count,
    host_verifications,
    host_identity_verified,
    coalesce(neighbourhood, 'neighbourhood not available') AS neighbourhood,
    property_type,
    room_type,
    coalesce(bedrooms, avg(bedrooms) OVER by_city) AS bedrooms,
    coalesce(minimum_nights, avg(minimum_nights) OVER by_city) AS minimum_nights,
    coalesce(maximum_nights, avg(maximum_nights) OVER by_city) AS maximum_nights,
    has_availability,
    coalesce(availability_30, avg(availability_30) OVER by_city) AS availability_30,
    coalesce(number_of_reviews, avg(number_of_reviews) OVER by_city) AS number_of_reviews,
    coalesce(number_of_reviews_ltm, avg(number_of_reviews_ltm) OVER by_city)
        AS number_of_reviews_ltm,
    coalesce(number_of_reviews_l30d, avg(number_of_reviews_l30d) OVER by_city)
        AS number_of_reviews_l30d,
    coalesce(review_scores_rating, avg(review_scores_rating) OVER by_city)
        AS review_scores_rating,
    coalesce(review_scores_accuracy, avg(review_scores_accuracy) OVER by_city)
        AS review_scores_accuracy,
    coalesce(review_scores_cleanliness, avg(review_scores_cleanliness) OVER by_city)
        AS review_scores_cleanliness,
    coalesce(review_scores_checkin, avg(review_scores_checkin) OVER by_city)
        AS review_scores_checkin,
    coalesce(review_scores_communication, avg(review_scores_communication) OVER by_city)
        AS review_scores_communication,
    coalesce(review_scores_location, avg(review_scores_location) OVER by_city)
        AS review_scores_location,
    coalesce(review_scores_value, avg(review_scores_value) OVER by_city) AS review_scores_value,
    instant_bookable,
    coalesce(price, avg(price) OVER by_city) AS price,
    coalesce(price_avg, avg(price_avg) OVER by_city) AS price_avg,
    coalesce(price_std, avg(price_std) OVER by_city) AS price_std,
    coalesce(beds, avg(beds) OVER by_city) AS beds,
    coalesce(accommodates, avg(accommodates) OVER by_city) AS accommodates,
    coalesce(reviews_per_month, avg(reviews_per_month) OVER by_city) AS reviews_per_month,
    coalesce(availability_60, avg(availability_60) OVER by_city) AS availability_60,
    coalesce(availability_90, avg(availability_90) OVER by_city) AS availability_90,
    coalesce(availability_365, avg(availability_365) OVER by_city) AS availability_365,
    coalesce(revenue, avg(revenue) OVER by_city) AS revenue,
    coalesce(booking_rate, avg(booking_rate) OVER by_city) AS booking_rate,
    coalesce(bathrooms_text, usual_bathrooms_text) AS bathrooms_text,
    coalesce(price_per_person, avg(price_per_person) OVER by_city) AS price_per_person,
    coalesce(accom_per_bed, avg(accom_per_bed) OVER by_city) AS accom_per_bed,
    coalesce(price_surge_percent, avg(price_surge_percent) OVER by_city) AS price_surge_percent,
    coalesce(price_std_percent, avg(price_std_percent) OVER by_city) AS price_std_percent
FROM unfilled_listings JOIN city_modes USING (city)
WINDOW by_city AS (PARTITION BY city)
