"""Readers for crawl data: input tables, raw directories and file formats."""
