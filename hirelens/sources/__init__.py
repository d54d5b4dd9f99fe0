"""Readers of the stored crawl tables and writers of its outputs."""
