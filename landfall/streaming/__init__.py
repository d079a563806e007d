"""Continuous ingestion: process data files as their arrivals are logged, each file exactly once."""
