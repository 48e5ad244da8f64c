"""Build the monthly item summary from the vendor feed and in-house crawl data."""
