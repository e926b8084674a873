"""Reusable ``DataFrame -> DataFrame`` transformations, parameterized by keys, periods and metrics."""
