"""Prepare a text corpus for language-model training: archive, filter, deduplicate, decontaminate, count and pack.

This subpackage uses the library's shared utilities, but nothing else in the library imports it.
"""
