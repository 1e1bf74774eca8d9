-- uses: listing_calendar_rollup
-- Once the stream has ended, it has stored the same rows as the batch rollup.
SELECT * FROM listing_calendar_rollup
