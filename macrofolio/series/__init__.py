"""Analyses of the price and unemployment series."""
