"""Column expressions shared by all jobs: safe conversions, exact ratios and calendar periods."""
