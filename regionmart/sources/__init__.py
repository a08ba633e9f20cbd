"""Readers for the input tables, workbook bytes and the listings API's JSON pages."""
