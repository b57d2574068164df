"""Readers for ragged JSON and dirty or typed CSV, and table sinks."""
