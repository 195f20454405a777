"""Operators for preparing large text corpora: filtering, de-duplication, scoring, mixing and archives."""
