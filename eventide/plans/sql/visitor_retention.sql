-- Visitors of each channel's daily cohorts who were active again so many days later.
WITH active AS (
  SELECT DISTINCT channel, visitor_key, CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS DATE) AS day
  FROM visitor_keys
  WHERE regexp_full_match(t, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL
), firsts AS (
  SELECT channel, visitor_key, min(day) AS cohort_day FROM active GROUP BY ALL
), sizes AS (
  SELECT channel, cohort_day, count(*) AS cohort_size FROM firsts GROUP BY ALL
)
SELECT *, visitors / cohort_size AS retention
FROM (
  SELECT channel, cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, cohort_size, count(*) AS visitors
  FROM active JOIN firsts USING (channel, visitor_key) JOIN sizes USING (channel, cohort_day)
  GROUP BY ALL
)
