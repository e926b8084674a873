"""Warehouse models that apply the operators to each subject area's columns and business rules.

This package performs no I/O. Each ``*_sql`` module reimplements the matching model in plain SQL.
"""
