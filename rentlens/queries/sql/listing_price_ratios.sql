-- uses: unfilled_listings
-- Calendar prices and ratios per listing.
SELECT city, id, price, price_avg, price_std,
    price_per_person, accom_per_bed, price_surge_percent, price_std_percent
FROM unfilled_listings
