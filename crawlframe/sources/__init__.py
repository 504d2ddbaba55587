"""Readers and writers of crawl tables: typed scans, the page archive and JSON records."""
