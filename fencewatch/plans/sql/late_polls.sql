-- Polls overtaken by a later request of the same feed that landed first.
SELECT p.poll_id, p.feed_id, p.requested_at, p.landed_at,
       CAST(floor(epoch_us(p.landed_at) / 1e6 - epoch_us(p.requested_at) / 1e6) AS BIGINT) AS delay_seconds,
       count(*) AS overtaken_by
FROM feed_polls p JOIN feed_polls q
  ON q.feed_id = p.feed_id AND q.requested_at > p.requested_at AND q.landed_at < p.landed_at
GROUP BY ALL
