"""Storage layer: Parquet tables, the warehouse that groups them, and shared scratch space."""
