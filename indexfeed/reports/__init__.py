"""Analytical reports on the holdings history.

Most functions take positions or portfolios (see :mod:`indexfeed.operators.holdings`), so a pipeline
that runs several reports can deduplicate the positions once, persist them, and reuse them for each.
"""
