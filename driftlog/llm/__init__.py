"""Preparation of training text at corpus scale: duplicates, personal data, quality, licences, packing."""
