"""Reading and landing data: Parquet and CSV scans, landed files and their
fingerprints, manifests, managed-table loads and contract conformance."""
