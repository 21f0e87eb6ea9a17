"""Tests for the corpus operators. TOKENIZER_DIR must point to the vocabulary file directory."""
