-- Ten-second windows on whole seconds holding three or more failures by arrival time.
WITH f AS (
  SELECT epoch_us(src_ts) AS us FROM good_logins WHERE state = 'fail'
), starts AS (
  SELECT CAST(floor(us / 1000000) AS BIGINT) - k AS s, us
  FROM f, range(0, 10) r(k)
)
SELECT make_timestamptz(s * 1000000) AS window_start, make_timestamptz((s + 10) * 1000000) AS window_end,
       count(*) AS failures
FROM starts
WHERE s * 1000000 <= us AND us < (s + 10) * 1000000
GROUP BY s HAVING count(*) >= 3
