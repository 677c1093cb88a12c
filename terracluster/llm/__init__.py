"""Text and vector operators for training corpora."""
