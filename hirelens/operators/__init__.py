"""DataFrame operators of the crawl: pages, links, postings, cleaning and counts."""
