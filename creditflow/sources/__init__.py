"""Readers for the raw tables: the transaction log, requests and CSV drops."""
