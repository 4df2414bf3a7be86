"""Extract visible text from HTML, preserving block, list and table layout."""
