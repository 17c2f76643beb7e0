"""Readers of raw text lines and writers of the text layouts."""
