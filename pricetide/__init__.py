"""A retail price data warehouse and analytics library built on PySpark."""
