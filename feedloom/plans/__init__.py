"""Entry points: one function per job taking a session and the folder that holds the
raw tables (``<root>/<table>.parquet``), plus the stateful jobs that store tables."""
