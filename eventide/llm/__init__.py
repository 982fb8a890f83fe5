"""Preparing text, chat, web and embedding data for language-model training."""
