"""Operators that turn raw documents, web pages and vectors into training data."""
