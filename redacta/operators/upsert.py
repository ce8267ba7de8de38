"""Keyed upserts: precombine, merge, and rewriting only the touched partitions.

A keyed write replaces rows whose key exists, inserts the others and keeps the
rest.  Parquet has no row-level update, so an upsert rewrites the partitions that
hold changed keys: those of the table's own partition column, or the hash buckets of the key
(``sources.tables.write_bucketed``).

1. The merged content of the touched partitions is staged in a work folder.
2. Each staged folder is moved into the table, after the one it replaces was moved aside.

So every row is written once.  A job that fails goes on where it stopped: with the
complete staged copy, whose folders are gone from it once they are in place.  Writing to
another location (``dest``) is also supported; overwriting the folder being read is refused.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from redacta import workspace
from redacta.config import DEFAULT_CONFIG, ErasureConfig
from redacta.sources.tables import bucket_of, read_partitioned, with_table_buckets


def latest_per_key(updates: DataFrame, keys, order_by) -> DataFrame:
    """One row per key: the one with the greatest ``order_by`` values.

    Implemented as a grouped ``max`` over a struct that starts with the
    ordering columns, so partial aggregation runs before the shuffle and a
    key changed very often does not pile its rows into one task.  Later
    columns of the struct break remaining ties deterministically.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order_by = [order_by] if isinstance(order_by, str) else list(order_by)
    rest = [c for c in updates.columns if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c) for c in order_by + rest]).alias("_w")
    return (updates.groupBy(*keys).agg(F.max(packed).alias("_w"))
            .select(*keys, *[F.col(f"_w.{c}").alias(c) for c in order_by + rest])
            .select(*updates.columns))


def reject_null_keys(updates: DataFrame, keys) -> DataFrame:
    """Fail the write when an update has a NULL key (checked lazily, per row)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    bad = None
    for k in keys:
        bad = F.col(k).isNull() if bad is None else bad | F.col(k).isNull()
    # A filter predicate, unlike an unused column, cannot be pruned away.
    return updates.filter(F.when(bad, F.raise_error(F.lit("update with a NULL key"))).otherwise(F.lit(True)))


def upsert(base: DataFrame, updates: DataFrame, keys) -> DataFrame:
    """Base rows whose key has no update, plus every update row.

    ``updates`` must hold one row per key (see ``latest_per_key``).  Columns
    are matched by name; base columns missing from the updates become NULL.
    An update with a NULL key fails the query.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    updates = reject_null_keys(updates, keys)
    kept = base.join(updates.select(*keys), keys, "left_anti")
    return kept.unionByName(updates.select(*[c for c in base.columns if c in updates.columns]),
                            allowMissingColumns=True).select(*base.columns)


def touched_buckets(spark: SparkSession, changed_keys: DataFrame, config: ErasureConfig) -> list[int]:
    if config.buckets == 1:
        return [0]
    # At most ``config.buckets`` small integers reach the driver.
    rows = (changed_keys.select(bucket_of(config.key, config.buckets).alias("b"))
            .distinct().collect())
    return sorted(r["b"] for r in rows)


def stage_merge(spark: SparkSession, table_path: str, merged_of, changed_keys: DataFrame,
                stage_path: str, config: ErasureConfig = DEFAULT_CONFIG, schema=None) -> None:
    """Stage the merged content of the buckets that ``changed_keys`` touch.

    ``merged_of(current)`` maps the current rows of those buckets to their new
    rows; ``changed_keys`` holds the changed record keys.  Skipped when a
    complete staged copy already exists, which is what makes a restart
    resume instead of merging against already rewritten buckets.
    """
    config = with_table_buckets(spark, table_path, config)
    if not workspace.is_complete(spark, stage_path):
        touched = touched_buckets(spark, changed_keys, config)
        b = config.bucket_column
        reader = spark.read if schema is None else spark.read.schema(schema)
        current = reader.parquet(table_path).filter(F.col(b).isin(touched))
        # Of a fixed number of tasks some get several buckets; rebalancing bounds what each reads.
        (merged_of(current).hint("rebalance", F.col(b))
         .write.mode("overwrite").partitionBy(b).parquet(stage_path))


def publish(spark: SparkSession, stage_path: str, table_path: str) -> None:
    """Move the partition folders of a complete staged copy into the table, in place of those it holds.

    A folder being replaced is moved aside first.  Running this again after a failure moves what is left.
    A staged copy in another file system is written into the table instead.
    """
    names = [n for n in workspace.subfolders(spark, stage_path) if "=" in n]
    if not names:
        return
    if not workspace.same_store(spark, stage_path, table_path):
        (read_partitioned(spark, stage_path).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(names[0].split("=")[0]).parquet(table_path))
        return

    def swap(name: str) -> None:
        here, aside = f"{table_path.rstrip('/')}/{name}", f"{stage_path}/_replaced/{name}"
        if workspace.exists(spark, here) and not workspace.exists(spark, aside):
            workspace.rename(spark, here, aside)
        workspace.rename(spark, f"{stage_path}/{name}", here)

    with ThreadPoolExecutor(16) as pool:
        list(pool.map(swap, names))
    workspace.delete_own(spark, f"{stage_path}/_replaced")


def in_partitions(table: DataFrame, changed: DataFrame, partition_by: str) -> DataFrame:
    """Rows of ``table`` in the partitions that ``changed`` names, as a filter that prunes the scan.

    The partition values come to the driver, which lists the table's folders anyway.
    """
    values = [r[0] for r in changed.select(partition_by).distinct().collect()]
    found = F.col(partition_by).isin([v for v in values if v is not None])
    return table.filter(found | F.col(partition_by).isNull() if None in values else found)


def rewrite_partitions(spark: SparkSession, table_path: str, merged_of, changed: DataFrame, partition_by: str,
                       stage_path: str, left: DataFrame | None = None, rebalance: bool = True) -> None:
    """Replace the partitions that ``changed`` names by ``merged_of(their rows)``, through a staged copy.

    ``left`` names the folders (column ``folder``) that rows may have left for another; those without rows become
    empty.  A rerun goes on from a complete staged copy.  Without ``rebalance`` each task writes the rows that it read,
    which saves a shuffle where ``merged_of`` needs none itself and keeps every row in its partition.
    """
    if not workspace.is_complete(spark, stage_path):
        current = in_partitions(read_partitioned(spark, table_path), changed, partition_by)
        merged = merged_of(current)
        # Rebalancing joins small pieces of a partition and splits a large one over several tasks.
        ((merged.hint("rebalance", F.col(partition_by)) if rebalance else merged)
         .write.mode("overwrite").partitionBy(partition_by).parquet(stage_path))
    if left is not None and not workspace.exists(spark, f"{stage_path}/_EMPTIED"):
        without = {r["folder"] for r in left.select("folder").distinct().collect()} - set(workspace.subfolders(spark, stage_path))
        empty = read_partitioned(spark, table_path).drop(partition_by).limit(0)
        for name in sorted(without):
            empty.write.mode("overwrite").parquet(f"{stage_path}/{name}")
        workspace.write_marker(spark, f"{stage_path}/_EMPTIED")
    publish(spark, stage_path, table_path)


def write_back(spark: SparkSession, table_path: str, updates: DataFrame, keys=None,
               work_dir: str | None = None, config: ErasureConfig = DEFAULT_CONFIG,
               dest: str | None = None, partition_by: str | None = None) -> None:
    """Persist an upsert of ``updates`` (one row per key) into a stored table.

    In place (``dest`` is None): only the touched buckets are rewritten, through
    a staged copy in ``work_dir``.  The table must use the bucketed layout, or be
    partitioned by its own column ``partition_by``; keys are then unique within a
    partition, and an update replaces the row in the partition that it names.
    To ``dest``: the whole upserted table is written there; ``dest`` must
    differ from ``table_path``.
    """
    keys = [config.key] if keys is None else ([keys] if isinstance(keys, str) else list(keys))
    updates = reject_null_keys(updates, keys)
    if dest is not None:
        if dest.rstrip("/") == table_path.rstrip("/"):
            raise ValueError("dest must differ from the table being read")
        base = spark.read.parquet(table_path)
        upsert(base, updates, keys).write.mode("overwrite").parquet(dest)
        return
    if work_dir is None:
        raise ValueError("an in-place write needs a work_dir for its staged copy")
    if partition_by is not None:
        named = updates.withColumn(partition_by, F.col(partition_by).cast("string"))

        def merged(current: DataFrame) -> DataFrame:
            same = [current[k] == named[k] for k in keys] + [current[partition_by].eqNullSafe(named[partition_by])]
            return current.join(named, same, "left_anti").unionByName(
                named.select(*[c for c in current.columns if c in named.columns]), allowMissingColumns=True)

        rewrite_partitions(spark, table_path, merged, named, partition_by, f"{work_dir}/staged")
        workspace.delete_own(spark, f"{work_dir}/staged")
        return
    config = with_table_buckets(spark, table_path, config)
    b = config.bucket_column
    keyed = updates if b in updates.columns else updates.withColumn(b, bucket_of(config.key, config.buckets))
    stage_merge(spark, table_path, lambda current: upsert(current, keyed, keys), updates.select(*keys), f"{work_dir}/staged", config)
    publish(spark, f"{work_dir}/staged", table_path)
    workspace.delete_own(spark, f"{work_dir}/staged")  # a rerun merges the same rows again, to the same table


def merge_moving(spark: SparkSession, table_path: str, updates: DataFrame, key: str, partition_by: str,
                 work_dir: str) -> DataFrame:
    """Upsert ``updates`` (one row per key) in place into a table partitioned by its own column, moving rows.

    A stored row is replaced wherever it lies, and its new image goes to the partition that it names.
    Partitions that no update enters or leaves keep their files.  Returns, per update,
    the key, ``known`` (the table held it), ``old_place`` and ``new_place`` (partition values as text).
    A rerun with the same ``work_dir`` goes on where the failed run stopped.
    """
    moves_path, staged = f"{work_dir}/moves", f"{work_dir}/staged"
    named = reject_null_keys(updates, key).withColumn(partition_by, F.col(partition_by).cast("string"))
    if not workspace.is_complete(spark, moves_path):
        # The file path of a row holds its partition's folder; "+" stands for itself there.
        folder = F.url_decode(F.replace(F.element_at(F.split("_metadata.file_path", "/"), -2), F.lit("+"), F.lit("%2B")))
        stored = read_partitioned(spark, table_path).select(
            key, F.col(partition_by).alias("old_place"), folder.alias("old_folder"), F.lit(True).alias("known"))
        (named.select(key, F.col(partition_by).alias("new_place")).join(stored, key, "left")
         .withColumn("known", F.coalesce("known", F.lit(False))).write.mode("overwrite").parquet(moves_path))
    moves = spark.read.parquet(moves_path)
    places = moves.select(F.col("new_place").alias(partition_by)).union(moves.filter("known").select("old_place"))
    rewrite_partitions(spark, table_path, lambda current: upsert(current, named, key), places, partition_by, staged,
                       left=moves.filter("known").select(F.col("old_folder").alias("folder")))
    workspace.delete_own(spark, staged)
    return moves.drop("old_folder")


def insert_new_keys(spark: SparkSession, table_path: str, rows: DataFrame, part: str, keys,
                    config: ErasureConfig = DEFAULT_CONFIG) -> None:
    """Add rows whose key the table does not hold yet, as the table's ``part`` folder.

    For keyed sets that only ever grow (acknowledged receipt handles): no
    stored row changes, so nothing is rewritten; the new keys are written as
    one more folder of the table.  Rerunning with the same ``part`` replaces
    that folder and gives the same table.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    target = f"{table_path.rstrip('/')}/{part}"
    if workspace.is_complete(spark, target):
        return
    stored = spark.read.parquet(table_path)
    new = rows.select(*keys).distinct().join(stored.select(*keys), keys, "left_anti")
    new.write.mode("overwrite").parquet(target)


def changed_flag(keys_df: DataFrame, key: str, flag: str = "_hit") -> DataFrame:
    """Distinct keys with a true flag column, ready for a left join."""
    return keys_df.select(key).distinct().withColumn(flag, F.lit(True))


def apply_where(df: DataFrame, flagged: DataFrame, key: str, change, flag: str = "_hit") -> DataFrame:
    """Rows of ``df`` with ``change(df)`` applied where ``key`` is in ``flagged``.

    A left join on the key keeps every row and column of ``df``.
    """
    joined = df.join(flagged, key, "left")
    hit: Column = F.coalesce(F.col(flag), F.lit(False))
    return change(joined, hit).drop(flag).select(*df.columns)
