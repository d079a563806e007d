"""Row and column transforms of scanned records: filters, normalization, typed projection, audits."""
