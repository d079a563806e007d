"""Outputs: dated Parquet snapshots, the run report, and the file-system calls behind them."""
