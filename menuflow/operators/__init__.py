"""DataFrame-to-DataFrame operators over listings, pages and text lines."""
