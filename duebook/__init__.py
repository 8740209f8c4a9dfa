"""Accounts-receivable analytics and payment-probability scoring on Apache Spark."""

__version__ = "0.1.0"
