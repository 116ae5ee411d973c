"""Operators that prepare training text: search, packing, duplicates, decontamination, language, quality, archives."""
