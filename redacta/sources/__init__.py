"""Readers and writers: tables, request files, staged batches and reports."""
