"""Readers for the input tables and writers for result tables."""

from lendwatch.sources.tables import (
    read_applications,
    read_loan_book,
    read_loan_outcomes,
    read_model_registry,
    read_model_scores,
    read_prediction_log,
    read_table,
)

__all__ = [
    "read_applications",
    "read_loan_book",
    "read_loan_outcomes",
    "read_model_registry",
    "read_model_scores",
    "read_prediction_log",
    "read_table",
]
