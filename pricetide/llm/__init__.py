"""Operators that prepare text and web pages as training data for language models."""

from pricetide.session import pickle_module_by_value

pickle_module_by_value(__name__)
