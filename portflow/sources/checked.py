"""Input checks that run before a job: required inputs must exist, optional
inputs are used only when present and complete."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class MissingInput(RuntimeError):
    """A required input is missing or lacks a required column."""


@dataclass(frozen=True)
class SourceCheck:
    """Outcome of checking one input."""

    name: str
    path: str
    required: bool
    status: str  # 'ok', 'missing' or 'incomplete'
    missing_columns: tuple[str, ...] = ()

    @property
    def usable(self) -> bool:
        return self.status == "ok"


def _is_missing_path(err: AnalysisException) -> bool:
    cond = getattr(err, "getCondition", None) or getattr(err, "getErrorClass", None)
    code = cond() if cond else None
    return code == "PATH_NOT_FOUND" or "Path does not exist" in str(err)


def checked_source(
    spark: SparkSession,
    name: str,
    path: str,
    columns: Sequence[str] = (),
    required: bool = True,
    reader: Callable[[SparkSession, str], DataFrame] | None = None,
    normalize: Callable[[str], str] = lambda c: c,
) -> tuple[DataFrame | None, SourceCheck]:
    """Opens an input and checks that it has ``columns``.

    A required input that is missing or incomplete raises ``MissingInput``.
    An optional one gives ``(None, check)`` so that the caller skips it.
    Column names are compared after ``normalize`` (for example lower-casing).
    Only the file listing and schema are read; no data is scanned.
    """
    read = reader or (lambda s, p: s.read.parquet(p))
    try:
        df = read(spark, path)
    except AnalysisException as err:
        if not _is_missing_path(err):
            raise
        check = SourceCheck(name, path, required, "missing")
        if required:
            raise MissingInput(f"required input '{name}' is missing: {path}") from err
        return None, check
    present = {normalize(c) for c in df.columns}
    lacking = tuple(c for c in columns if normalize(c) not in present)
    if lacking:
        check = SourceCheck(name, path, required, "incomplete", lacking)
        if required:
            raise MissingInput(f"required input '{name}' lacks columns {list(lacking)}: {path}")
        return None, check
    return df, SourceCheck(name, path, required, "ok")


def source_report(spark: SparkSession, checks: Sequence[SourceCheck]) -> DataFrame:
    """The checks as a small table: name, path, required, status, missing columns."""
    rows = [(c.name, c.path, c.required, c.status, list(c.missing_columns)) for c in checks]
    return spark.createDataFrame(
        rows,
        "name string, path string, required boolean, status string, missing_columns array<string>",
    )
