"""Loan-portfolio analytics on PySpark: default risk, profitability and funding against budget."""

__version__ = "0.1.0"
