-- with: valid_feed
SELECT * EXCLUDE (feed_id, received_at), feed_id, count(*) OVER (PARTITION BY id) AS version_count
FROM valid_feed
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, feed_id DESC) = 1
