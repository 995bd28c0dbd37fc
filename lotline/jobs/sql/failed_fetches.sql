-- Failed page fetches, and whether a later fetch of the same URL succeeded.
SELECT f.page_id, f.source, f.feed, f.slice, f.page_no, f.request_url, f.status, f.fetched_at, f.body,
       EXISTS (SELECT 1 FROM feed_pages ok
               WHERE ok.request_url = f.request_url AND ok.status = 200 AND ok.fetched_at > f.fetched_at) AS recovered
FROM feed_pages f
WHERE f.status IS NULL OR f.status <> 200
