-- Page views and unique visitors per report over reporting periods ending 2026-05-28.
WITH periods(period, lo, hi) AS (
  VALUES ('last_7_days', DATE '2026-05-21', DATE '2026-05-28'),
         ('last_1_month', DATE '2026-04-28', DATE '2026-05-28'),
         ('last_3_months', DATE '2026-02-28', DATE '2026-05-28'),
         ('last_1_year', DATE '2025-05-28', DATE '2026-05-28'),
         ('month_01', DATE '2026-01-01', DATE '2026-01-31'),
         ('month_02', DATE '2026-02-01', DATE '2026-02-28'),
         ('month_03', DATE '2026-03-01', DATE '2026-03-31'),
         ('month_04', DATE '2026-04-01', DATE '2026-04-30'),
         ('month_05', DATE '2026-05-01', DATE '2026-05-28'),
         ('quarter_1', DATE '2026-01-01', DATE '2026-03-31'),
         ('quarter_2', DATE '2026-04-01', DATE '2026-05-28')
)
SELECT p.period, b.report_type, b.report_id, count(*) AS pv, count(DISTINCT b.visitor) AS uv
FROM report_beacons b JOIN periods p ON b.day BETWEEN p.lo AND p.hi
GROUP BY ALL
