-- Per feed slice: fetches, failures, and the pages and records of its resolved chain of next links.
WITH RECURSIVE
resolved AS (
  SELECT source, feed, slice, request_url AS url,
         arg_max(page_id, (fetched_at, page_id)) AS page_id,
         arg_max(coalesce(json_exists(body, '$."@odata.nextLink"'), false), (fetched_at, page_id)) AS has_link,
         arg_max(json_extract_string(body, '$."@odata.nextLink"'), (fetched_at, page_id)) AS next_link,
         arg_max(coalesce(json_array_length(body, '$.value'), 0), (fetched_at, page_id)) AS n_records
  FROM feed_pages WHERE status = 200
  GROUP BY ALL
),
starts AS (
  SELECT source, feed, slice, arg_max(request_url, (fetched_at, page_id)) AS url
  FROM feed_pages WHERE page_no = 1 GROUP BY ALL
),
chain(source, feed, slice, url) AS (
  SELECT s.source, s.feed, s.slice, s.url FROM starts s
  JOIN resolved r USING (source, feed, slice, url)
  UNION
  SELECT c.source, c.feed, c.slice, r.next_link
  FROM chain c
  JOIN resolved r USING (source, feed, slice, url)
  JOIN resolved n ON n.source = c.source AND n.feed = c.feed AND n.slice = c.slice AND n.url = r.next_link
  WHERE r.has_link AND r.next_link IS NOT NULL
),
per_chain AS (
  SELECT source, feed, slice, count(*) AS chain_pages, sum(r.n_records) AS records,
         bool_or(NOT r.has_link) AS complete
  FROM chain JOIN resolved r USING (source, feed, slice, url)
  GROUP BY ALL
),
fetches AS (
  SELECT source, feed, slice, count(*) AS fetches,
         count(*) FILTER (WHERE status IS NULL OR status <> 200) AS failed
  FROM feed_pages GROUP BY ALL
)
SELECT f.source, f.feed, f.slice, f.fetches, f.failed,
       coalesce(p.chain_pages, 0) AS chain_pages, coalesce(p.records, 0) AS records,
       coalesce(p.complete, false) AS complete
FROM fetches f LEFT JOIN per_chain p USING (source, feed, slice)
