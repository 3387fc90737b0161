"""Readers and writers for topics, CSV folders, model folders and result tables."""
