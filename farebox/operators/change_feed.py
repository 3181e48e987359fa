"""Merging an insert/update/delete change feed into a keyed table.

Per key, changes take effect in order of (changed_at, change_id), whatever
their arrival order:

* I sets the row to the change's image,
* U does the same only when the row exists at that point, otherwise nothing,
* D removes the row if present, otherwise nothing,
* protected columns (the sale price) keep their value once a row exists; only
  an I on an absent row sets them.

The end state follows from three per-key facts, each an order-aware
aggregate (``max_by``/``min_by``), so no key's history is ever gathered into
one task and hot keys are combined map-side:

1. the last I-or-D decides whether the row exists at the end (no I/D: it
   exists iff it existed at the start);
2. the last I/U image holds the end values of the unprotected columns (a U
   before the row's last re-creation is always followed by that I);
3. the first I after the last D re-created the row (if the row did not exist
   at the start, or was deleted) and so holds the protected values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farebox.session import checkpoint_dir


def change_order() -> Column:
    return F.struct("changed_at", "change_id")


def _when_op(ops: Sequence[str], value: Column, extra: Column | None = None) -> Column:
    cond = F.col("op").isin(list(ops))
    if extra is not None:
        cond = cond & extra
    return F.when(cond, value)


def latest_images(changes: DataFrame, key: str, columns: Sequence[str],
                  ops: Sequence[str] = ("U",)) -> DataFrame:
    """Per key, the latest image among changes of ``ops`` (by changed_at, then change_id)."""
    image = F.struct(*columns)
    picked = (changes.where(F.col("op").isin(list(ops))).groupBy(key)
              .agg(F.max_by(image, change_order()).alias("_img")))
    return picked.select(key, *[F.col(f"_img.{c}").alias(c) for c in columns])


def merge_changes(base: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
                  protected: Sequence[str] = ()) -> DataFrame:
    """The table after applying ``changes`` to ``base`` (one row per key in each input)."""
    unprotected = [c for c in columns if c not in protected]
    order = change_order()
    last_delete = (changes.where(F.col("op") == "D").groupBy(key)
                   .agg(F.max(order).alias("_last_d")))
    after_d = F.col("_last_d").isNull() | (order > F.col("_last_d"))
    summary = (changes.join(last_delete, key, "left").groupBy(key).agg(
        F.max_by(F.col("op"), _when_op(("I", "D"), order)).alias("_last_id_op"),
        F.max_by(F.struct(*unprotected), _when_op(("I", "U"), order)).alias("_vals"),
        F.max(_when_op(("I", "U"), F.lit(True))).alias("_has_vals"),
        F.min_by(F.struct(*protected), _when_op(("I",), order, after_d)).alias("_born")
        if protected else F.lit(None).alias("_born"),
        F.max(F.col("_last_d").isNotNull()).alias("_had_delete")))
    start = base.select(key, *columns, F.lit(True).alias("_at_start"))
    joined = start.join(summary, key, "full")
    at_start = F.coalesce("_at_start", F.lit(False))
    exists = (F.when(F.col("_last_id_op") == "I", True)
               .when(F.col("_last_id_op") == "D", False)
               .otherwise(at_start))
    recreated = F.coalesce("_had_delete", F.lit(False)) | ~at_start
    out = [F.col(key)]
    for c in columns:
        if c in protected:
            out.append(F.when(recreated, F.col(f"_born.{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.when(F.coalesce("_has_vals", F.lit(False)), F.col(f"_vals.{c}"))
                       .otherwise(F.col(c)).alias(c))
    return joined.where(exists).select(*out)


def replay_changes(base: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
                   protected: Sequence[str] = (), blocks: int | None = None) -> DataFrame:
    """Each change with the row state just before and just after it.

    Adds ``_present_before``, ``_present_after`` and, for every column c,
    ``_before_c`` and ``_after_c``.

    The state before a change depends on every earlier change of its key, a
    prefix computation.  It is done as a blocked parallel prefix so that no
    key's history has to sit in one task:

    1. the feed is range-partitioned on (key, changed_at, change_id) into
       ``blocks`` partitions; each partition is a block, so a hot key spans
       many blocks of bounded size (the numbered feed is checkpointed to the
       shared checkpoint folder, so every use sees the same blocks);
    2. inside a block, states are computed for both possible incoming states
       (row present or absent); values not set inside the block are carried in;
    3. per key, the block summaries (at most one per partition, a bounded
       array) are folded in order from the key's starting row, giving each
       block's actual incoming state;
    4. each change picks its state for that incoming state and fills carried
       values from it.
    """
    spark = changes.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    unprotected = [c for c in columns if c not in protected]
    # Block numbers come from a sampled range partitioning; checkpointing the
    # numbered feed fixes them once, for both uses below and for any recovery.
    checkpoint_dir(spark)
    ev = (changes.repartitionByRange(n, key, "changed_at", "change_id")
          .withColumn("_block", F.spark_partition_id())
          .checkpoint(eager=True))
    w = Window.partitionBy(key, "_block").orderBy("changed_at", "change_id")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    mark = F.when(F.col("op") == "I", True).when(F.col("op") == "D", False)
    ev = ev.withColumn("_mark_prev", F.last(mark, ignorenulls=True).over(earlier))
    vals_img = F.struct(*unprotected)
    prot_img = F.struct(*protected) if protected else F.struct(F.lit(None).alias("_none"))
    for p, tag in ((True, "t"), (False, "f")):
        before = F.coalesce(F.col("_mark_prev"), F.lit(p))
        ev = ev.withColumn(f"_pb_{tag}", before)
        ev = ev.withColumn(f"_pa_{tag}", F.coalesce(mark, F.col(f"_pb_{tag}")))
        applies = (F.col("op") == "I") | ((F.col("op") == "U") & F.col(f"_pb_{tag}"))
        born = (F.col("op") == "I") & ~F.col(f"_pb_{tag}")
        ev = ev.withColumn(f"_vb_{tag}", F.last(F.when(applies, vals_img), True).over(earlier))
        ev = ev.withColumn(f"_va_{tag}", F.last(F.when(applies, vals_img), True).over(upto))
        ev = ev.withColumn(f"_rb_{tag}", F.last(F.when(born, prot_img), True).over(earlier))
        ev = ev.withColumn(f"_ra_{tag}", F.last(F.when(born, prot_img), True).over(upto))
    # Block summaries: the state after the block's last change, for each incoming state.
    order = F.struct("changed_at", "change_id")
    summary = (ev.groupBy(key, "_block").agg(F.max_by(F.struct(
        *[F.col(f"_{x}_{tag}").alias(f"{x}_{tag}") for tag in ("t", "f")
          for x in ("pa", "va", "ra")]), order).alias("s")))
    start = base.select(key, F.lit(True).alias("present"), vals_img.alias("vals"),
                        prot_img.alias("prot"))
    null_vals = F.lit(None).cast(start.schema["vals"].dataType)
    null_prot = F.lit(None).cast(start.schema["prot"].dataType)
    per_key = (summary.groupBy(key)
               .agg(F.array_sort(F.collect_list(F.struct("_block", "s"))).alias("blocks"))
               .join(start, key, "left"))
    init = F.struct(F.coalesce("present", F.lit(False)).alias("present"),
                    F.coalesce(F.col("vals"), null_vals).alias("vals"),
                    F.coalesce(F.col("prot"), null_prot).alias("prot"),
                    F.array().cast(T.ArrayType(T.StructType([
                        T.StructField("_block", T.IntegerType()),
                        T.StructField("present", T.BooleanType()),
                        T.StructField("vals", start.schema["vals"].dataType),
                        T.StructField("prot", start.schema["prot"].dataType)]))).alias("seen"))

    def step(acc, blk):
        s = blk["s"]
        here = acc["present"]
        seen = F.concat(acc["seen"], F.array(F.struct(
            blk["_block"].alias("_block"), here.alias("present"), acc["vals"].alias("vals"),
            acc["prot"].alias("prot"))))
        return F.struct(
            F.when(here, s["pa_t"]).otherwise(s["pa_f"]).alias("present"),
            F.coalesce(F.when(here, s["va_t"]).otherwise(s["va_f"]), acc["vals"]).alias("vals"),
            F.coalesce(F.when(here, s["ra_t"]).otherwise(s["ra_f"]), acc["prot"]).alias("prot"),
            seen.alias("seen"))

    incoming = (per_key.select(key, F.explode(F.aggregate("blocks", init, step)["seen"])
                               .alias("i"))
                .select(key, F.col("i._block").alias("_block"),
                        F.col("i.present").alias("_in_present"),
                        F.col("i.vals").alias("_in_vals"), F.col("i.prot").alias("_in_prot")))
    ev = ev.join(incoming, [key, "_block"])
    pick = lambda name: F.when(F.col("_in_present"), F.col(f"{name}_t")).otherwise(
        F.col(f"{name}_f"))
    ev = (ev.withColumn("_present_before", pick("_pb"))
            .withColumn("_present_after", pick("_pa")))
    vb = F.coalesce(pick("_vb"), F.col("_in_vals"))
    va = F.coalesce(pick("_va"), F.col("_in_vals"))
    rb = F.coalesce(pick("_rb"), F.col("_in_prot"))
    ra = F.coalesce(pick("_ra"), F.col("_in_prot"))
    for c in columns:
        b_src, a_src = (rb, ra) if c in protected else (vb, va)
        ev = ev.withColumn(f"_before_{c}", F.when(F.col("_present_before"), b_src[c]))
        ev = ev.withColumn(f"_after_{c}", F.when(F.col("_present_after"), a_src[c]))
    return ev


def change_audit_rows(base: DataFrame, changes: DataFrame, key: str, columns: Sequence[str],
                      protected: Sequence[str], text) -> DataFrame:
    """Per change that alters the row: one row per column with its value before and after.

    audit_type is I when the row was absent before, D when the change removed
    it, U otherwise.  Changes that alter nothing (ignored, or identical
    values) log nothing.  ``text(df, col)`` renders values as strings.
    """
    ev = replay_changes(base, changes, key, columns, protected)
    before, after = F.col("_present_before"), F.col("_present_after")
    differs = F.lit(False)
    for c in columns:
        differs = differs | ~F.col(f"_before_{c}").eqNullSafe(F.col(f"_after_{c}"))
    alters = (before != after) | (before & after & differs)
    kind = F.when(~before & after, "I").when(before & ~after, "D").otherwise("U")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"),
                               text(ev, f"_before_{c}").alias("old_value"),
                               text(ev, f"_after_{c}").alias("new_value")) for c in columns])
    return (ev.where(alters)
            .select("change_id", kind.alias("audit_type"),
                    F.col(key).cast("string").alias("key_value"), "username",
                    F.col("changed_at").alias("audit_date"), F.inline(pairs))
            .select("change_id", "audit_type", "column_name", "key_value", "old_value",
                    "new_value", "username", "audit_date"))
