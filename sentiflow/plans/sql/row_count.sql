-- Number of landed raw post lines, repeats and unreadable lines included.
SELECT count(*) AS rows FROM raw_posts
