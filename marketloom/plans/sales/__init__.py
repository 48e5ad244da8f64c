"""Monthly reports, growth series and estimates built from crawled sales detail."""
