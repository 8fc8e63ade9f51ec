"""Loan default models and a learned scorecard, trained with Spark MLlib on closed loans."""
