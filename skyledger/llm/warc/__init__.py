"""Writing WARC archives, making them seekable, and reading records by offset."""
