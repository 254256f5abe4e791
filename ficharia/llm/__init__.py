"""Training-data preparation: filters, near-duplicate removal, tokenising and scoring of text corpora."""
