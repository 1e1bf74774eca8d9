-- uses: money_amounts, percent_amounts
-- Listings with numbers for money and percents, and null for numbers that are not finite.
SELECT l.* REPLACE (
    money.amount AS price,
    response.amount AS host_response_rate,
    acceptance.amount AS host_acceptance_rate,
    if(isfinite(host_total_listings_count), host_total_listings_count, NULL)
        AS host_total_listings_count,
    if(isfinite(accommodates), accommodates, NULL) AS accommodates,
    if(isfinite(bedrooms), bedrooms, NULL) AS bedrooms,
    if(isfinite(beds), beds, NULL) AS beds,
    if(isfinite(review_scores_rating), review_scores_rating, NULL) AS review_scores_rating,
    if(isfinite(review_scores_accuracy), review_scores_accuracy, NULL) AS review_scores_accuracy,
    if(isfinite(review_scores_cleanliness), review_scores_cleanliness, NULL)
        AS review_scores_cleanliness,
    if(isfinite(review_scores_checkin), review_scores_checkin, NULL) AS review_scores_checkin,
    if(isfinite(review_scores_communication), review_scores_communication, NULL)
        AS review_scores_communication,
    if(isfinite(review_scores_location), review_scores_location, NULL) AS review_scores_location,
    if(isfinite(review_scores_value), review_scores_value, NULL) AS review_scores_value,
    if(isfinite(reviews_per_month), reviews_per_month, NULL) AS reviews_per_month
)
FROM listings_raw l
LEFT JOIN money_amounts money ON l.price = money.text
LEFT JOIN percent_amounts response ON l.host_response_rate = response.text
LEFT JOIN percent_amounts acceptance ON l.host_acceptance_rate = acceptance.text
