-- uses: feed_messages, encoded_texts
SELECT message_id, term, term_index, n, weight FROM feed_messages JOIN encoded_texts USING (review_text)
