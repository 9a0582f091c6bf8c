"""Preparation of text for training language models: cleaning, de-duplication, mixing, tokens and chats."""
