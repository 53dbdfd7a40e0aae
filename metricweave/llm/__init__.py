"""Preparation of text corpora and chat logs for training language models."""
