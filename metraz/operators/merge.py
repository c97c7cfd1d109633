"""Upserts and type-2 history, returning the next state of a table.

Plain Parquet tables cannot be updated in place, so each operator returns
the table's next state as a DataFrame; the caller writes it to a new
location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metraz.functions.expressions import normalized_text
from metraz.operators.keys import extend_keys


def upsert(target: DataFrame, source: DataFrame, keys: list[str],
           update: list[str], insert: dict[str, Column] | None = None,
           matched: dict[str, Column] | None = None) -> DataFrame:
    """Merge ``source`` into ``target`` on ``keys``; no row is deleted.

    Matched rows take the ``update`` columns from the source (source nulls
    overwrite) and any ``matched`` expressions; other target columns are
    kept. Target-only rows stay unchanged. Source-only rows take the
    ``update`` columns from the source and ``insert`` expressions for the
    rest; these may read any source column ``c`` as ``s__c``. A full outer join with a presence marker on each side decides
    per row, so it is one shuffle on the keys.
    """
    insert = insert or {}
    matched = matched or {}
    t = target.select(*[F.col(c).alias(f"t__{c}") for c in target.columns], F.lit(True).alias("t__present"))
    s = source.select(*[F.col(c).alias(f"s__{c}") for c in source.columns], F.lit(True).alias("s__present"))
    cond = None
    for k in keys:
        c = F.col(f"t__{k}") == F.col(f"s__{k}")
        cond = c if cond is None else cond & c
    joined = t.join(s, cond, "full_outer")
    in_t = F.col("t__present").isNotNull()
    in_s = F.col("s__present").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            expr = F.coalesce(F.col(f"t__{c}"), F.col(f"s__{c}"))
        elif c in update:
            expr = F.when(in_s, F.col(f"s__{c}")).otherwise(F.col(f"t__{c}"))
            if c in matched:
                expr = F.when(in_t & in_s, matched[c]).otherwise(expr)
        else:
            new_value = insert.get(c, F.lit(None))
            kept = F.col(f"t__{c}")
            if c in matched:
                kept = F.when(in_s, matched[c]).otherwise(kept)
            expr = F.when(in_t, kept).otherwise(new_value)
        out.append(expr.cast(target.schema[c].dataType).alias(c))
    return joined.select(*out)


def scd2_merge(dim: DataFrame, source: DataFrame, key: str, tracked: list[str],
               copied: list[str], as_of: Column, surrogate: str,
               constants: dict[str, Column] | None = None) -> DataFrame:
    """One type-2 merge of ``source`` into the versioned dimension ``dim``.

    A current row changes when any ``tracked`` column differs from its
    key's source row, comparing null as empty and ignoring trailing spaces.
    Changed rows are closed (``valid_to = as_of``, not current). Every
    source key that changed or has no current row gets a new current row
    from the source columns ``copied``, with ``constants`` added, valid from
    ``as_of`` and keyed after the largest existing ``surrogate`` in key
    order. Keys absent from the source stay current; other rows are kept.
    """
    constants = constants or {}
    current = dim.filter(F.col("is_current"))
    src = source.select(key, *copied)
    differs = None
    for c in tracked:
        d = normalized_text(F.col(f"d.{c}")) != normalized_text(F.col(f"s.{c}"))
        differs = d if differs is None else differs | d
    changed_keys = (current.alias("d").join(src.alias("s"), F.col(f"d.{key}") == F.col(f"s.{key}"))
                    .filter(differs).select(F.col(f"d.{surrogate}").alias("__closed")))
    closed_marker = changed_keys.withColumn("__is_closed", F.lit(True))
    kept = (dim.join(closed_marker, dim[surrogate] == closed_marker["__closed"], "left")
            .withColumn("valid_to", F.when(F.col("__is_closed").isNotNull(), as_of.cast("date"))
                        .otherwise(F.col("valid_to")))
            .withColumn("is_current", F.when(F.col("__is_closed").isNotNull(), F.lit(False))
                        .otherwise(F.col("is_current")))
            .drop("__closed", "__is_closed"))
    still_current = kept.filter(F.col("is_current")).select(key)
    new_rows = src.join(still_current, key, "left_anti")
    for name, expr in constants.items():
        new_rows = new_rows.withColumn(name, expr)
    new_rows = (new_rows
                .withColumn("valid_from", as_of.cast("date"))
                .withColumn("valid_to", F.lit(None).cast("date"))
                .withColumn("is_current", F.lit(True)))
    keyed = extend_keys(new_rows, dim, [F.col(key)], surrogate)
    return kept.unionByName(keyed.select(*dim.columns))
