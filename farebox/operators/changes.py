"""Guarded writes, updates, deletes and audits as DataFrame-to-DataFrame steps.

Nothing is changed in place: each operator returns the next state of a table
and, where it can refuse, the rows that caused the refusal.  A refusal covers
the whole batch.  It stays lazy: the next state is chosen with an EXISTS
subquery over the violations, which Spark evaluates once and cheaply.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.operators.identity import consecutive_ids


@dataclass
class Outcome:
    """The next state of a table and the rows that refused the change (if any)."""

    next_state: DataFrame
    violations: DataFrame


def choose(accepted: DataFrame, refused: DataFrame, violations: DataFrame) -> DataFrame:
    """``accepted`` when ``violations`` is empty, otherwise ``refused``."""
    clean = ~violations.exists()
    return accepted.where(clean).unionByName(refused.where(~clean))


def guard_year_range(target: DataFrame, batch: DataFrame, key: str, col: str,
                     lo: int, hi: int, mode: str = "insert") -> Outcome:
    """Insert ``batch``, or update rows by key with it, unless a year of ``col`` lies outside lo..hi.

    NULL passes.  An update batch holds one row per key and the columns to overwrite.
    """
    year = F.year(col)
    violations = batch.where((year < lo) | (year > hi)).select(key, col)
    if mode == "update":
        written = update_from(target, batch, key, [c for c in batch.columns if c != key])
    elif mode == "insert":
        written = target.unionByName(batch)
    else:
        raise ValueError("mode must be 'update' or 'insert'")
    return Outcome(choose(written, target, violations), violations)


def guard_read_only(target: DataFrame, attempts: DataFrame, table: str, key: str) -> Outcome:
    """Refuse every attempted change to a read-only table; report each with its reason."""
    violations = attempts.select(key, "op", F.lit(f"{table} is read-only").alias("reason"))
    return Outcome(target, violations)


def update_from(target: DataFrame, source: DataFrame, key: str,
                columns: Sequence[str]) -> DataFrame:
    """Overwrite ``columns`` of target rows that have a source row; NULLs overwrite.

    Source rows without a target row are ignored.  ``source`` must hold one
    row per key.
    """
    src = source.select(F.col(key), F.lit(True).alias("_matched"),
                        *[F.col(c).alias(f"_new_{c}") for c in columns])
    joined = target.join(src, key, "left")
    out = []
    for c in target.columns:
        if c in columns:
            out.append(F.when(F.col("_matched"), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def update_protected(target: DataFrame, updates: DataFrame, key: str,
                     protected: Sequence[str]) -> Outcome:
    """Apply updates to every column except ``protected``; list the attempts to change those.

    ``updates`` must hold one row per key for the next state (the attempts
    list any number of rows per key).
    """
    other = [c for c in target.columns if c != key and c not in protected]
    cur = target.select(key, *[F.col(c).alias(f"_old_{c}") for c in protected])
    tried = updates.join(cur, key)
    differs = None
    for c in protected:
        d = ~F.col(c).eqNullSafe(F.col(f"_old_{c}"))
        differs = d if differs is None else (differs | d)
    attempts = tried.where(differs)
    return Outcome(update_from(target, updates, key, other), attempts)


def guarded_write(target: DataFrame, batch: DataFrame, key: str, col: str, max_len: int,
                  mode: str = "update") -> Outcome:
    """Refuse the whole batch when any ``col``, ignoring trailing spaces, exceeds ``max_len``.

    Otherwise the batch updates rows by key (``mode='update'``) or is appended
    (``mode='insert'``); a batch is one or the other, never an upsert.
    """
    length = F.length(F.rtrim(F.col(col)))
    violations = (batch.where(length > max_len)
                  .select(key, col, length.cast("int").alias("name_length")))
    if mode == "update":
        written = update_from(target, batch, key, [c for c in batch.columns if c != key])
    elif mode == "insert":
        written = target.unionByName(batch)
    else:
        raise ValueError("mode must be 'update' or 'insert'")
    return Outcome(choose(written, target, violations), violations)


def repair_where(df: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Conditional update: set ``assignments`` on rows where ``predicate`` is TRUE."""
    return df.withColumns({c: F.when(predicate, v).otherwise(F.col(c))
                           for c, v in assignments.items()})


@dataclass(frozen=True)
class Edge:
    """A reference from ``child.fk`` to ``parent.pk`` with its delete action."""

    parent: str
    pk: str
    child: str
    fk: str
    action: str = "cascade"  # cascade, set_null or restrict


def delete_cascade(tables: Mapping[str, DataFrame], keys: Mapping[str, str],
                   roots: Mapping[str, DataFrame], edges: Iterable[Edge]) -> dict[str, DataFrame]:
    """Keys deleted per table: the roots plus every row reached through cascading edges.

    ``edges`` are visited parent-first (the key graph has no cycles); a table
    with several cascading parents collects the union of their deletions.
    Returned frames hold one column, the table's key.
    """
    deleted = {name: df.select(keys[name]).distinct() for name, df in roots.items()}
    for e in edges:
        if e.action != "cascade" or e.parent not in deleted:
            continue
        parent_keys = deleted[e.parent].select(F.col(keys[e.parent]).alias(e.fk))
        reached = (tables[e.child].join(parent_keys, e.fk, "left_semi")
                   .select(keys[e.child]).distinct())
        deleted[e.child] = (deleted[e.child].unionByName(reached).distinct()
                            if e.child in deleted else reached)
    return deleted


def remove_keys(df: DataFrame, key: str, deleted: DataFrame) -> DataFrame:
    return df.join(deleted.select(key), key, "left_anti")


def delete_set_null(child: DataFrame, fk: str, deleted_parent_keys: DataFrame) -> DataFrame:
    """Keep children of deleted parents and clear their reference; adds ``_cleared``."""
    gone = deleted_parent_keys.select(F.col(deleted_parent_keys.columns[0]).alias(fk),
                                      F.lit(True).alias("_cleared")).distinct()
    return (child.join(gone, fk, "left")
            .withColumn("_cleared", F.coalesce("_cleared", F.lit(False)))
            .withColumn(fk, F.when(F.col("_cleared"), F.lit(None)).otherwise(F.col(fk)))
            .select(*child.columns, "_cleared"))


def restrict_delete(parent: DataFrame, pk: str, roots: DataFrame, child: DataFrame,
                    child_key: str, fk: str) -> Outcome:
    """Refuse deleting parents that surviving children still reference (all or nothing)."""
    root_keys = roots.select(F.col(pk).alias(fk)).distinct()
    blocking = (child.where(F.col(fk).isNotNull()).join(root_keys, fk)
                .select(F.col(fk).alias(pk), child_key))
    after = parent.join(roots.select(pk), pk, "left_anti")
    return Outcome(choose(after, parent, blocking), blocking)


def audit_changes(before: DataFrame, after: DataFrame, key: str, columns: Sequence[str],
                  table: str, as_of: Column, user: Column, text,
                  mode: str = "net", touched: DataFrame | None = None) -> DataFrame:
    """Column-level audit rows between two states of a table.

    ``net``: I for keys only in ``after``, D for keys only in ``before``, U (all
    columns) for keys whose values differ NULL-safely.  ``literal``: keys in
    both that some change touched log I and D rows for every column, plus U
    rows when a column changed between two non-NULL values.  ``text(df, col)``
    renders a value as a string.
    """
    b = before.select(F.col(key), F.lit(True).alias("_in_before"),
                      *[text(before, c).alias(f"_old_{c}") for c in columns])
    a = after.select(F.col(key), F.lit(True).alias("_in_after"),
                     *[text(after, c).alias(f"_new_{c}") for c in columns])
    both = b.join(a, key, "full")
    in_b = F.coalesce("_in_before", F.lit(False))
    in_a = F.coalesce("_in_after", F.lit(False))
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               F.col(f"_old_{c}").alias("old_value"),
                               F.col(f"_new_{c}").alias("new_value")) for c in columns])
    null = F.lit(None).cast("string")
    if mode == "net":
        any_diff = F.lit(False)
        for c in columns:
            any_diff = any_diff | ~F.col(f"_old_{c}").eqNullSafe(F.col(f"_new_{c}"))
        kind = (F.when(~in_b, "I").when(~in_a, "D").when(any_diff, "U"))
        rows = (both.withColumn("audit_type", kind).where(F.col("audit_type").isNotNull())
                .select(key, "audit_type", F.inline(pairs)))
        rows = rows.withColumn("old_value", F.when(F.col("audit_type") == "I", null)
                               .otherwise(F.col("old_value")))
        rows = rows.withColumn("new_value", F.when(F.col("audit_type") == "D", null)
                               .otherwise(F.col("new_value")))
    elif mode == "literal":
        if touched is None:
            raise ValueError("literal mode needs the touched keys")
        marks = touched.select(key).distinct().withColumn("_touched", F.lit(True))
        both = both.join(marks, key, "left")
        hit = F.coalesce("_touched", F.lit(False))
        strict_diff = F.lit(False)
        for c in columns:
            o, n = F.col(f"_old_{c}"), F.col(f"_new_{c}")
            strict_diff = strict_diff | F.coalesce(o != n, F.lit(False))
        kinds = (F.when(~in_b, F.array(F.lit("I")))
                  .when(~in_a, F.array(F.lit("D")))
                  .when(hit & strict_diff, F.array(F.lit("I"), F.lit("D"), F.lit("U")))
                  .when(hit, F.array(F.lit("I"), F.lit("D"))))
        rows = (both.withColumn("audit_type", F.explode(kinds))
                .select(key, "audit_type", F.inline(pairs)))
        rows = (rows.withColumn("old_value", F.when(F.col("audit_type") == "I", null)
                                .otherwise(F.col("old_value")))
                    .withColumn("new_value", F.when(F.col("audit_type") == "D", null)
                                .otherwise(F.col("new_value"))))
    else:
        raise ValueError("mode must be 'net' or 'literal'")
    logged = rows.select(
        "audit_type", F.lit(table).alias("table_name"), "column_name",
        F.col(key).cast("string").alias("key_value"), "old_value", "new_value",
        as_of.cast("timestamp_ntz").alias("audit_date"), user.alias("username"))
    numbered = consecutive_ids(logged, ["key_value", "column_name", "audit_type"], "audit_id",
                               follow_order=False)
    return numbered.select("audit_id", "audit_type", "table_name", "column_name", "key_value",
                           "old_value", "new_value", "audit_date", "username")


def fill_omitted(batch: DataFrame, columns: Sequence[str],
                 defaults: Mapping[str, Column]) -> DataFrame:
    """Give an insert batch every table column: omitted ones take their default
    (or NULL when none is declared); explicit NULLs in the batch stay NULL."""
    present = set(batch.columns)
    out = []
    for c in columns:
        if c in present:
            out.append(F.col(c))
        elif c in defaults:
            out.append(defaults[c].alias(c))
        else:
            out.append(F.lit(None).alias(c))
    extra = [F.col(c) for c in batch.columns if c not in columns]
    return batch.select(*extra, *out)


def add_computed(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Store computed columns; NULL inputs give NULL."""
    return df.withColumns(dict(exprs))


@dataclass
class DeleteResult:
    """Next state of every table, the keys deleted per table, any blocking rows,
    and the state the delete would give if nothing blocked it."""

    next_tables: dict[str, DataFrame]
    deleted: dict[str, DataFrame]
    blocking: DataFrame
    proposed: dict[str, DataFrame]


def delete_with_references(tables: Mapping[str, DataFrame], keys: Mapping[str, str],
                           roots: Mapping[str, DataFrame], edges: Sequence[Edge]) -> DeleteResult:
    """Delete root rows following every reference's delete action.

    Cascading references delete children (parent-first order); set-null
    references keep children and clear the reference; restricting references
    refuse the whole delete when a child that survives the cascades still
    names a deleted parent.  ``blocking`` lists such children as
    (child_table, child_key, parent_table, parent_key); when it has rows,
    ``next_tables`` equals ``tables``.
    """
    deleted = delete_cascade(tables, keys, roots, edges)
    blocking_parts = []
    for e in edges:
        if e.action != "restrict" or e.parent not in deleted:
            continue
        gone = deleted[e.parent].select(F.col(keys[e.parent]).alias(e.fk))
        child = tables[e.child]
        if e.child in deleted:
            child = remove_keys(child, keys[e.child], deleted[e.child])
        blocking_parts.append(
            child.join(gone, e.fk).select(F.lit(e.child).alias("child_table"),
                                          F.col(keys[e.child]).cast("string").alias("child_key"),
                                          F.lit(e.parent).alias("parent_table"),
                                          F.col(e.fk).cast("string").alias("parent_key")))
    spark = next(iter(tables.values())).sparkSession
    blocking = spark.createDataFrame(
        [], "child_table string, child_key string, parent_table string, parent_key string")
    for part in blocking_parts:
        blocking = blocking.unionByName(part)
    proposed = {}
    for name, df in tables.items():
        out = remove_keys(df, keys[name], deleted[name]) if name in deleted else df
        for e in edges:
            if e.action == "set_null" and e.child == name and e.parent in deleted:
                out = delete_set_null(out, e.fk, deleted[e.parent]).drop("_cleared")
        proposed[name] = out
    next_tables = {name: choose(proposed[name], tables[name], blocking) for name in tables}
    return DeleteResult(next_tables, deleted, blocking, proposed)
