"""Readers for scraped data and live feeds."""
