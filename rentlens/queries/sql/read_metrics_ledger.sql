-- The ledger's lines as typed rows.
SELECT nullif(fields[1], '') AS city, nullif(fields[2], '') AS target,
    if(isfinite(numbers[3]), numbers[3], NULL) AS mae,
    if(isfinite(numbers[4]), numbers[4], NULL) AS rmse,
    if(isfinite(numbers[5]), numbers[5], NULL) AS r2
FROM (
    SELECT string_split(line, ',') AS fields,
        [
            TRY_CAST(regexp_extract(f, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE)
            FOR f IN fields
        ] AS numbers
    FROM ledger_lines
    WHERE trim(line, ' ') <> ''
)
WHERE len(fields) <= 5
