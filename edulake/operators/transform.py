"""Projection, casting, renaming, flattening, decoding and enrichment operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_rename(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]]) -> DataFrame:
    """Pick, order and rename columns in one projection: ``{source: target}`` in output order."""
    pairs = mapping.items() if isinstance(mapping, Mapping) else mapping
    return df.select([F.col(src).alias(dst) for src, dst in pairs])


def _sanitized(dt: T.DataType) -> T.DataType:
    if isinstance(dt, T.StructType):
        return T.StructType([T.StructField(f.name.replace("-", "_"), _sanitized(f.dataType), f.nullable) for f in dt.fields])
    if isinstance(dt, T.ArrayType):
        return T.ArrayType(_sanitized(dt.elementType), dt.containsNull)
    return dt


def sanitize_names(df: DataFrame, retype: Mapping[str, T.DataType] | None = None) -> DataFrame:
    """Replace ``-`` with ``_`` in top-level and nested field names so SQL can address them.

    Struct casts go by position, so the target type is derived from the input schema; ``retype``
    may replace the whole type of a top-level column (after renaming) to narrow nested ids.
    """
    retype = retype or {}
    out = []
    for f in df.schema.fields:
        name = f.name.replace("-", "_")
        target = retype.get(name, _sanitized(f.dataType))
        c = F.col(f"`{f.name}`")
        out.append((c if target == f.dataType else c.cast(target)).alias(name))
    return df.select(out)


def leaf_paths(dt: T.StructType, prefix: str = "") -> list[str]:
    """Dotted paths of every non-struct leaf, depth first, in field order."""
    paths: list[str] = []
    for f in dt.fields:
        path = f"{prefix}{f.name}"
        if isinstance(f.dataType, T.StructType):
            paths += leaf_paths(f.dataType, path + ".")
        else:
            paths.append(path)
    return paths


def field(path: str) -> Column:
    """A nested field by dotted path; a NULL parent gives NULL."""
    parts = path.split(".")
    c = F.col(f"`{parts[0]}`")
    for p in parts[1:]:
        c = c.getField(p)
    return c


def flatten_structs(df: DataFrame, names: Mapping[str, str] | Sequence[tuple[str, str]] | None = None) -> DataFrame:
    """Make one column of each nested leaf in one projection.

    ``names`` maps dotted paths to output names (and fixes their order); by default every leaf is
    taken and named by its path with ``_`` for ``.``.
    """
    if names is None:
        pairs = [(p, p.replace(".", "_")) for p in leaf_paths(df.schema)]
    else:
        pairs = list(names.items()) if isinstance(names, Mapping) else list(names)
    return df.select([field(p).alias(n) for p, n in pairs])


def decode_labels(c: Column | str, labels: Mapping[int, str], default: str) -> Column:
    """A label for a code: one ``CASE WHEN`` branch per listed code, ``default`` for NULL and unlisted codes."""
    code = F.col(c) if isinstance(c, str) else c
    expr = None
    for k, v in labels.items():
        expr = F.when(code == F.lit(k), F.lit(v)) if expr is None else expr.when(code == F.lit(k), F.lit(v))
    return F.lit(default) if expr is None else expr.otherwise(F.lit(default))


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """Mark ``df`` for a broadcast join only after checking that it holds at most ``max_rows`` rows.

    The check is a bounded count (it never reads past ``max_rows + 1`` rows) over a persisted copy,
    so the join reuses the rows the check computed; a lost block is recomputed from lineage. Beyond
    the bound the frame is returned unmarked and Spark plans a shuffle join, with adaptive
    execution free to switch strategy at run time.
    """
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    n = kept.limit(max_rows + 1).count()
    return F.broadcast(kept) if n <= max_rows else kept


def left_enrich(fact: DataFrame, lookups: Sequence[tuple[DataFrame, str, str, Sequence[str]]]) -> DataFrame:
    """Chain left outer equi-joins ``fact.fact_key = dim.dim_key`` adding ``columns`` of each dimension.

    NULL and unmatched keys keep the fact row with NULL names; a repeated dimension key repeats the
    fact row once per match, as a left join does. Each dimension is projected to its key and the
    wanted columns before the join, so only those columns are read and shipped.
    """
    out = fact
    for i, (dim, fact_key, dim_key, columns) in enumerate(lookups):
        k = f"__k{i}"
        slim = dim.select(F.col(dim_key).alias(k), *[F.col(c) for c in columns])
        out = out.join(slim, F.col(fact_key) == F.col(k), "left").drop(k)
    return out
