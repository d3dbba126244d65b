"""Operators that turn raw web and document tables into training data for language models."""
