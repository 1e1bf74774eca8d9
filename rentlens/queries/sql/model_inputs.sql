-- uses: curate_listings, split_and_folds
-- Features and targets of the cities that can be modelled.
SELECT city, id, split, fold5, fold3,
    price, availability_365, beds, accommodates, availability_60, review_scores_rating,
    reviews_per_month, availability_30, revenue, booking_rate
FROM curate_listings JOIN split_and_folds USING (city, id)
WINDOW by_city AS (PARTITION BY city)
QUALIFY count_if(split = 'train') OVER by_city >= 10
    AND count_if(split = 'test') OVER by_city >= 1
    AND count(*) OVER by_city = count(
        price + availability_365 + beds + accommodates + availability_60 + review_scores_rating
        + reviews_per_month + availability_30 + revenue + booking_rate
    ) OVER by_city
