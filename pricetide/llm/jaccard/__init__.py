"""An exact Jaccard self-join on word shingles, using prefix filtering on token combinations."""
