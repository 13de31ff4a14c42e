-- Per UTC creation day: raw lines whose third field reads as a creation time
-- ("Sat Mar 02 14:05:11 UTC 2024"), how many arrived more than an hour
-- later, and the largest and mean arrival lag in seconds.
WITH fields AS (
    SELECT received_at,
           nullif(regexp_replace(string_split(value, ',')[3], '(?s)^"(.*)"\z', '\1'), '') AS t
    FROM raw_posts
),
parsed AS (
    SELECT received_at,
           CAST(try_strptime(
               regexp_extract(t, '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) UTC ([0-9]{4})$', 1)
               || ' ' || regexp_extract(t, '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) UTC ([0-9]{4})$', 2)
               || ' ' || regexp_extract(t, '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) UTC ([0-9]{4})$', 6),
               '%b %d %Y') AS DATE) AS created_date,
           CAST(regexp_extract(t, '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) UTC ([0-9]{4})$', 3) AS BIGINT) AS h,
           CAST(regexp_extract(t, '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) UTC ([0-9]{4})$', 4) AS BIGINT) AS m,
           CAST(regexp_extract(t, '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) UTC ([0-9]{4})$', 5) AS BIGINT) AS s
    FROM fields
    WHERE regexp_matches(t, '^[A-Za-z]{3} ([A-Za-z]{3}) ([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) UTC ([0-9]{4})$')
),
lagged AS (
    SELECT created_date,
           epoch_us(received_at)
               - (CAST(created_date - DATE '1970-01-01' AS BIGINT) * 86400 + h * 3600 + m * 60 + s) * 1000000 AS lag_us
    FROM parsed
    WHERE created_date IS NOT NULL AND h <= 23 AND m <= 59 AND s <= 59
)
SELECT created_date,
       count(*) AS lines,
       count(*) FILTER (WHERE lag_us > CAST(3600000000 AS BIGINT)) AS late,
       max(lag_us) / 1e6 AS max_lag_seconds,
       avg(lag_us) / 1e6 AS mean_lag_seconds
FROM lagged
GROUP BY created_date
