"""Readers for the input tables, landed JSON pages, workbook rows and CSV files."""
