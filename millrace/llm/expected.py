"""Brute-force DuckDB reference queries that define the expected output of the exact corpus jobs."""

from pathlib import Path


def get_corpus_sql(job_name: str) -> str:
    """Return the named job's reference query over the input tables."""
    return (Path(__file__).parent / "sql" / f"{job_name}.sql").read_text("utf-8")
