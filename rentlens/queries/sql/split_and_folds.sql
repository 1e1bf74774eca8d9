-- The split and the folds, from MD5 digests of the id.
SELECT city, id,
    if(CAST('0x' || md5('2022:split:' || id)[:8] AS BIGINT) % 100 < 30, 'test', 'train') AS split,
    CAST(CAST('0x' || md5('2022:fold:' || id)[:8] AS BIGINT) % 5 AS INTEGER) AS fold5,
    CAST(CAST('0x' || md5('2022:fold:' || id)[:8] AS BIGINT) % 3 AS INTEGER) AS fold3
FROM listings_raw
