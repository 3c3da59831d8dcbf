-- Hourly page views and unique visitors per report, labelled with local hour text.
SELECT report_type, report_id, strftime(local_ts, '%Y-%m-%d %H') AS hour,
       count(*) AS pv, count(DISTINCT visitor) AS uv
FROM report_beacons
GROUP BY ALL
