"""Text operators for preparing language-model training data: counting, packing, scoring, filtering."""
