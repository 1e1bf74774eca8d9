-- uses: typed_nights
-- Share of available nights per city and month, with a 95% band.
SELECT city,
    CAST(date_trunc('month', night) AS DATE) AS month_start,
    strftime(night, '%m/%Y') AS month_label,
    count(booked) AS n,
    avg(booked) AS available_share,
    avg(booked) - 1.96 * stddev_samp(booked) / sqrt(count(booked)) AS band_low,
    avg(booked) + 1.96 * stddev_samp(booked) / sqrt(count(booked)) AS band_high
FROM typed_nights
WHERE night IS NOT NULL
GROUP BY ALL
