-- Daily page views, exact unique visitors and the earliest beacon's URL per report.
SELECT report_type, day, report_id,
       arg_min(url, (local_ts, src_partition, src_offset)) AS loc,
       count(*) AS pv, count(DISTINCT visitor) AS uv
FROM report_beacons
GROUP BY report_type, day, report_id
