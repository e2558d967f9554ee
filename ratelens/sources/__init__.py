"""Inputs and outputs: source tables, CSV exports, Excel workbooks, result tables."""
