-- uses: typed_listings, listing_calendar_rollup
-- Listings with their calendar figures and ratios, before gaps are filled.
SELECT l.* EXCLUDE (price), r.price, r.price_avg, r.price_std, r.revenue, r.booking_rate,
    r.price / nullif(accommodates, 0) AS price_per_person,
    accommodates / nullif(beds, 0) AS accom_per_bed,
    (r.price_avg / nullif(r.price, 0) - 1) * 100 AS price_surge_percent,
    r.price_std / nullif(r.price, 0) * 100 AS price_std_percent
FROM typed_listings l
LEFT JOIN listing_calendar_rollup r ON l.city = r.city AND l.id = r.listing_id
