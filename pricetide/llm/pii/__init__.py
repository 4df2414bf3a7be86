"""Pseudonymise PII with realistic surrogates that keep the text coherent."""
