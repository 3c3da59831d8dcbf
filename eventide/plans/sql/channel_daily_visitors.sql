-- Hits and distinct visitor keys per local day and channel.
SELECT CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, channel,
       count(*) AS hits, count(DISTINCT visitor_key) AS visitors
FROM visitor_keys
WHERE regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
GROUP BY ALL
