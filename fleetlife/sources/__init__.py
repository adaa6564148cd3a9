"""Readers and writers: landed tables, raw text files, JSON requests, CSV, images, saved models."""
