"""Run DuckDB queries against the corpus tables in a data directory."""

from pathlib import Path

import duckdb
import pyarrow as pa


def run_corpus_sql(statement: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            if (path := Path(data_dir, f"{table}.parquet")).exists():
                connection.execute(
                    f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
                )
        return pa.table(connection.sql(statement))
