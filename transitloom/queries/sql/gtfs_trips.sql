-- uses: position_terms, feed_terms
SELECT * FROM feed_trips
