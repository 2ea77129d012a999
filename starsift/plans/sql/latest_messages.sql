-- uses: feed_messages
SELECT * FROM feed_messages
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY coalesce(written_at, received_at) DESC, message_id DESC) = 1
