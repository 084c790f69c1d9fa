"""Spending reports from bank and card statements, built on Spark."""

import sys

from pyspark import cloudpickle

from spendsift.operators.categorize import Rulebook
from spendsift.operators.expenses import find_expenses
from spendsift.plans.reporting import (
    report_enriched_files,
    report_rows,
    report_statements,
)

__all__ = [
    "Rulebook",
    "find_expenses",
    "report_enriched_files",
    "report_rows",
    "report_statements",
]

# Pickle task-side Python helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
