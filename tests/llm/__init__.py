"""Tests for the corpus operators, mostly against the reference implementations in ``by_hand``."""
