"""Helpers for inspecting query plans and output files."""

from pathlib import Path

from pyspark.sql import DataFrame

from milepost.sources.storage import Location


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output as a string. Capturing stdout would interleave plans from concurrent tests."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def list_data_file_paths(directory: Location) -> set[str]:
    """Return the paths of the data files that Spark would read, relative to the directory."""
    root = Path(directory.path)
    paths = (path.relative_to(root) for path in root.rglob("*") if path.is_file())
    return {
        str(path)
        for path in paths
        if not any(part.startswith(("_", ".")) for part in path.parts)
    }
