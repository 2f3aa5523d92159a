"""Table schemas, readers and matrix file formats."""
