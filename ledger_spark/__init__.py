"""Spark jobs for the annual-accounts returns of healthcare providers.

Loads yearly workbook rows into one long fact table, mines code and line
dimensions from template workbooks, enriches the fact and measures what fails
to map, profiles the data, ranks and samples lines, totals spending by keyword
theme, and tracks how the reporting codes change between years.
"""
