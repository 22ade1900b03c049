"""Preparation of training text for language models: duplicates, leaks, toxicity, tokens, pages, chats."""
