"""Inputs: the landing store, the sidecar catalog, the delimited-text scan and snapshot readers."""
