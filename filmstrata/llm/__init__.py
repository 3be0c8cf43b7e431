"""Operators that turn raw pages and documents into training data for language models."""

from filmstrata.session import register_pickle_by_value

register_pickle_by_value(__name__)
