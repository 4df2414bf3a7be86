"""End-to-end batch jobs that read a source and publish tables: warehouse loads and reports."""
