"""Checks and repairs of a table's columns. None of them starts a job."""

import re
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType

from fridaycast.defaults import INDEX_SOURCES
from fridaycast.functions.names import quoted

INDEX_SUFFIX = re.compile("_(?:" + "|".join(map(re.escape, INDEX_SOURCES)) + ")$")


def require_columns(df: DataFrame, columns: Iterable[str], table: str) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` naming all of ``columns`` that it lacks."""
    missing = [column for column in columns if column not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks required columns: {', '.join(missing)}")
    return df


def null_non_finite(df: DataFrame) -> DataFrame:
    """Turn NaN and infinity into null in every floating-point column."""

    def cleaned(name: str, kind: str) -> str:
        return (
            f"IF(abs({name}) < double('inf'), {name}, NULL) AS {name}"
            if kind in ("double", "float")
            else name
        )

    return df.selectExpr(*[cleaned(quoted(name), kind) for name, kind in df.dtypes])


def flatten_structs(df: DataFrame) -> DataFrame:
    """Replace nested columns by their fields, named by all levels joined with underscores."""

    def leaves(column: Column, name: str, kind) -> Iterator[Column]:
        if isinstance(kind, StructType):
            for field in kind.fields:
                yield from leaves(
                    column[field.name], f"{name}_{field.name}", field.dataType
                )
        else:
            yield column.alias(name)

    return df.select(
        [
            leaf
            for f in df.schema.fields
            for leaf in leaves(df[f.name], f.name, f.dataType)
        ]
    )


def normalize_legacy_column_names(df: DataFrame) -> DataFrame:
    """Undo what older exports did to headers: ``('X', 'Y')``, ``X.1`` and ``X_^VIX`` all become ``X``."""

    def repaired(name: str) -> str:
        if name.startswith("(") and "," in name:
            return re.sub(r"[(']", "", name.partition(",")[0]).strip(" ")
        if "." in name:
            return name.partition(".")[0]
        return INDEX_SUFFIX.sub("", name)

    return df.toDF(*map(repaired, df.columns))


def select_first_matching_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """For each name, the leftmost column spelled exactly so, or null text if there is none."""
    found = df.columns
    numbered = df.toDF(*[f"_{index}" for index in range(len(found))])
    sources = {
        name: f"_{found.index(name)}" if name in found else "string(NULL)"
        for name in names
    }
    return numbered.selectExpr(
        *[f"{source} AS {quoted(name)}" for name, source in sources.items()]
    )


def drop_error_columns(df: DataFrame) -> DataFrame:
    """Drop the forecasters' failure messages, which are for the run's log and not for the ledger."""
    return df.drop(*[name for name in df.columns if name.endswith("_error")])
