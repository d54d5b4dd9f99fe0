"""Column expressions of the crawl and the page reader used inside tasks."""
