"""Readers and writers: input tables, raw text files and report files."""
