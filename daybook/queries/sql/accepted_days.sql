-- uses: check_required_feeds, quarantine_feed_lines
-- The days whose three feeds have landed without a malformed line.
SELECT business_date FROM check_required_feeds WHERE day_ready
EXCEPT SELECT business_date FROM quarantine_feed_lines WHERE chosen
