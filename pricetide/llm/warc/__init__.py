"""Read and write indexed web archives in the WARC format."""
