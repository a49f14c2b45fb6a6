"""Readers for Parquet tables, directory trees and streams of text lines."""
