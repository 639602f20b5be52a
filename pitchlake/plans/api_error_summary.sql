-- Timestamps are returned as zone-less UTC values.
SELECT * REPLACE (timezone('UTC', first_at) AS first_at, timezone('UTC', last_at) AS last_at) FROM (
SELECT league, season, http_status, count(*) AS failures, min(fetched_at) AS first_at, max(fetched_at) AS last_at
FROM api_responses WHERE http_status <> 200 GROUP BY league, season, http_status
)
