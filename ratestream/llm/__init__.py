"""Preparing training text at corpus scale: deduplication, filtering, tokenisation and training order."""
