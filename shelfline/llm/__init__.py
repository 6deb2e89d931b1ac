"""Preparation of training text for language models: token counts, packing,
licence scans, benchmark decontamination, chat formatting, quality filters,
near-duplicate classes, article extraction and personal data."""
