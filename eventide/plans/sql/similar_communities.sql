-- The ten communities that share the largest part of each community's viewers.
WITH viewers AS (
  SELECT DISTINCT community, phone FROM parsed_views WHERE community IS NOT NULL AND phone IS NOT NULL
), sizes AS (
  SELECT community, count(*) AS n FROM viewers GROUP BY ALL
), pairs AS (
  SELECT a.community, b.community AS similar_community, count(*) AS common_viewers
  FROM viewers a JOIN viewers b ON a.phone = b.phone AND a.community <> b.community GROUP BY ALL
), rated AS (
  SELECT p.*, common_viewers / (a.n + b.n - common_viewers) AS similarity
  FROM pairs p JOIN sizes a ON a.community = p.community JOIN sizes b ON b.community = p.similar_community
)
SELECT community, CAST(row_number() OVER (PARTITION BY community ORDER BY similarity DESC, similar_community) AS INTEGER) AS rank,
       similar_community, common_viewers, similarity
FROM rated QUALIFY rank <= 10
