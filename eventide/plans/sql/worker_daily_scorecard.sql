-- Private leads, new memos and listing scores of on-duty workers per local day.
SELECT worker_id, CAST(CAST(src_ts AS TIMESTAMP) + INTERVAL 8 HOUR AS DATE) AS day,
       CAST(sum(lead) AS BIGINT) AS leads, CAST(sum(memo) AS BIGINT) AS memos,
       count(score) AS scores, avg(score) AS mean_score
FROM (
  SELECT v.value->>'workerId' AS worker_id, v.src_ts, 1 AS lead, 0 AS memo, NULL::BIGINT AS score
  FROM lead_first_visit_routing r
  JOIN (SELECT DISTINCT src_partition, src_offset, src_ts, value FROM view_log WHERE topic = 'house-view') v
    USING (src_partition, src_offset) WHERE r.route = 'private'
  UNION ALL
  SELECT CASE t WHEN 'crm.worker_memo' THEN d->>'worker_id' ELSE d->>'WORKER_ID' END, src_ts, 0,
         CASE t WHEN 'crm.worker_memo' THEN 1 ELSE 0 END,
         CASE t WHEN 'qa.listing_score' THEN
           CASE WHEN regexp_full_match(trim(d->>'SCORE'), '[+-]?[0-9]+') THEN try_cast(trim(d->>'SCORE') AS BIGINT) END END
  FROM (SELECT src_ts, lower(j->>'database') || '.' || lower(j->>'table') AS t,
               unnest(CAST(j->'data' AS JSON[])) AS d
        FROM envelopes WHERE upper(j->>'type') = 'INSERT' AND json_type(j->'data') = 'ARRAY')
  WHERE t IN ('crm.worker_memo', 'qa.listing_score')
) WHERE worker_id IN (SELECT worker_id FROM duty_roster)
GROUP BY ALL HAVING leads > 0 OR memos > 0 OR scores > 0
