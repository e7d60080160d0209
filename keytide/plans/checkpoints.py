"""Jobs over checkpoint listings (``checkpoint_files``).

A listing row is one stored file with its size, modification time and, for
``metadata`` files and state-version manifests, its text. These jobs answer
what the checkpoint lister prints (operators, partitions, versions, files) and
what a restore needs: which manifests are readable, which SST files they name,
which files are garbage, and which batches were planned but never committed.
All of it is regular expressions, JSON parsing, aggregations and joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keytide.functions.manifests import (
    BATCH_PATTERN,
    OPERATOR_PATTERN,
    checkpoint_root,
    manifest_problem,
    parse_manifest,
    sst_name,
    state_parts,
    version_of,
)
from keytide.sources.tables import read_table

# A state version or its checksum file; group 1 is the version.
VERSION_OR_CHECKSUM = r"^(?=[0-9]+\.zip$|\.[0-9]+\.zip\.crc$)\.?([0-9]+)"
ROOT_JOB_PATTERN = r"^[a-z0-9]+://[^/]+/([^/]+)/[^/]+$"


def files_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``checkpoint_files`` listing table in ``data_dir``."""
    return read_table(spark, data_dir, "checkpoint_files")


def with_parts(files: DataFrame) -> DataFrame:
    """The listing with ``checkpoint_root`` and the state-folder parts."""
    return files.withColumn("checkpoint_root", checkpoint_root(F.col("path"))).withColumn(
        "_st", state_parts(F.col("path"))
    )


def _partition_files(files: DataFrame) -> DataFrame:
    return files.where(F.col("_st").isNotNull()).select(
        "path",
        "size_bytes",
        "modified_ts",
        "content",
        F.col("_st.root").alias("checkpoint_root"),
        F.col("_st.operator_id").alias("operator_id"),
        F.col("_st.partition_id").alias("partition_id"),
        F.col("_st.rest").alias("_rest"),
    )


def manifests(files: DataFrame) -> DataFrame:
    """State-version files ``<v>.zip`` with their parsed SST entries
    (``_entries`` is null when the manifest does not read)."""
    parts = _partition_files(with_parts(files))
    return parts.withColumn("version", version_of(F.col("_rest"))).where(F.col("version").isNotNull()).withColumn(
        "_entries", parse_manifest(F.col("content"))
    )


def sst_files(files: DataFrame) -> DataFrame:
    parts = _partition_files(with_parts(files))
    return parts.withColumn("dfs_file", sst_name(F.col("_rest"))).where(F.col("dfs_file").isNotNull())


def checkpoint_listing_job_of(files: DataFrame) -> DataFrame:
    """Per root, operator and partition folder: latest state version, files
    anywhere under the folder and their bytes."""
    parts = _partition_files(with_parts(files))
    return parts.groupBy("checkpoint_root", "operator_id", "partition_id").agg(
        F.max(version_of(F.col("_rest"))).alias("latest_version"),
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
    )


def checkpoint_operators_of(files: DataFrame) -> DataFrame:
    """Per root and stateful operator: partition folders, newest state version,
    stored bytes (schema and metadata files included) and whether a state
    schema was written."""
    op = files.select(
        "size_bytes",
        F.regexp_extract("path", OPERATOR_PATTERN, 1).alias("checkpoint_root"),
        F.regexp_extract("path", OPERATOR_PATTERN, 2).alias("_op"),
        F.regexp_extract("path", OPERATOR_PATTERN, 3).alias("_rest"),
        state_parts(F.col("path")).alias("_st"),
    ).where(F.col("_op") != F.lit(""))
    return op.groupBy("checkpoint_root", F.col("_op").cast("int").alias("operator_id")).agg(
        F.count_distinct("_st.partition_id").alias("partitions"),
        F.max(version_of(F.col("_st.rest"))).alias("latest_version"),
        F.sum("size_bytes").alias("bytes"),
        F.max(F.col("_rest").startswith("_stateSchema/")).alias("has_schema"),
    )


def checkpoint_sst_manifest_of(files: DataFrame) -> DataFrame:
    """Every readable manifest entry with its listed size and whether the SST
    file it names is in the listing."""
    entries = manifests(files).where(F.col("_entries").isNotNull()).select(
        "checkpoint_root", "operator_id", "partition_id", "version", F.explode("_entries").alias("_e")
    )
    present = sst_files(files).select(
        "checkpoint_root", "operator_id", "partition_id", "dfs_file", F.lit(True).alias("present")
    ).distinct()
    out = entries.select(
        "checkpoint_root",
        "operator_id",
        "partition_id",
        "version",
        F.col("_e.localFileName").alias("local_file"),
        F.col("_e.dfsSstFileName").alias("dfs_file"),
        F.col("_e.sizeBytes").alias("listed_bytes"),
    ).join(present, on=["checkpoint_root", "operator_id", "partition_id", "dfs_file"], how="left")
    return out.select(
        "checkpoint_root",
        "operator_id",
        "partition_id",
        "version",
        "local_file",
        "dfs_file",
        "listed_bytes",
        F.coalesce(F.col("present"), F.lit(False)).alias("present"),
    )


def orphan_sst_files_of(files: DataFrame) -> DataFrame:
    """Listed SST files no readable manifest of their partition names."""
    named = (
        manifests(files)
        .where(F.col("_entries").isNotNull())
        .select(
            "checkpoint_root",
            "operator_id",
            "partition_id",
            F.explode("_entries.dfsSstFileName").alias("dfs_file"),
        )
        .distinct()
    )
    ssts = sst_files(files)
    orphans = ssts.join(named, on=["checkpoint_root", "operator_id", "partition_id", "dfs_file"], how="left_anti")
    return orphans.select("path", "checkpoint_root", "operator_id", "partition_id", "size_bytes", "modified_ts")


def corrupt_manifests_of(files: DataFrame) -> DataFrame:
    """State-version files a restore would fail on, with the first problem:
    missing text, bad header, unreadable JSON, or a named SST not listed."""
    mans = manifests(files).withColumn("problem", manifest_problem(F.col("content")))
    keys = ["checkpoint_root", "operator_id", "partition_id"]
    present = sst_files(files).select(*keys, "dfs_file", F.lit(True).alias("_here")).distinct()
    named = mans.where(F.col("problem").isNull()).select(
        "path", *keys, F.explode("_entries.dfsSstFileName").alias("dfs_file")
    )
    missing = (
        named.join(present, on=[*keys, "dfs_file"], how="left")
        .where(F.col("_here").isNull())
        .select("path")
        .distinct()
        .withColumn("_missing", F.lit("missing_sst"))
    )
    out = mans.join(missing, on="path", how="left").withColumn(
        "problem", F.coalesce(F.col("problem"), F.col("_missing"))
    )
    return out.where(F.col("problem").isNotNull()).select(
        "path", "checkpoint_root", "operator_id", "partition_id", "version", "problem"
    )


def state_version_bytes_of(files: DataFrame) -> DataFrame:
    """Bytes each state version needs for a restore: per root, operator and
    version, the manifests themselves plus the distinct SST files they name."""
    mans = manifests(files).where(F.col("_entries").isNotNull())
    distinct_ssts = F.array_distinct(
        F.transform("_entries", lambda e: F.struct(e["dfsSstFileName"].alias("n"), e["sizeBytes"].alias("b")))
    )
    sst_bytes = F.aggregate(distinct_ssts, F.lit(0).cast("bigint"), lambda acc, e: acc + F.coalesce(e["b"], F.lit(0)))
    per_manifest = mans.select(
        "checkpoint_root", "operator_id", "version", (F.col("size_bytes") + sst_bytes).alias("_bytes")
    )
    return per_manifest.groupBy("checkpoint_root", "operator_id", "version").agg(
        F.count(F.lit(1)).alias("partitions"), F.sum("_bytes").alias("restore_bytes")
    )


def uncommitted_batches_of(files: DataFrame) -> DataFrame:
    """Per root: last planned and last committed micro-batch, and the planned
    batches without a commit (a restart runs them again)."""
    batches = files.select(
        F.regexp_extract("path", BATCH_PATTERN, 1).alias("checkpoint_root"),
        F.regexp_extract("path", BATCH_PATTERN, 2).alias("_kind"),
        F.regexp_extract("path", BATCH_PATTERN, 3).alias("_b"),
    ).where(F.col("_b") != F.lit(""))
    batches = batches.withColumn("_b", F.col("_b").cast("bigint"))
    planned = batches.where(F.col("_kind") == "offsets").select("checkpoint_root", "_b").distinct()
    committed = batches.where(F.col("_kind") == "commits").select("checkpoint_root", "_b").distinct()
    open_batches = planned.join(committed, on=["checkpoint_root", "_b"], how="left_anti")
    last_commit = committed.groupBy("checkpoint_root").agg(F.max("_b").alias("last_committed"))
    per_root = planned.groupBy("checkpoint_root").agg(F.max("_b").alias("last_planned"))
    pending = open_batches.groupBy("checkpoint_root").agg(F.sort_array(F.collect_list("_b")).alias("uncommitted"))
    out = per_root.join(last_commit, on="checkpoint_root", how="left").join(pending, on="checkpoint_root", how="left")
    return out.select(
        "checkpoint_root",
        "last_planned",
        "last_committed",
        F.coalesce(F.col("uncommitted"), F.array().cast("array<bigint>")).alias("uncommitted"),
    )


def unretained_checkpoints_of(files: DataFrame, jobs: DataFrame | None = None) -> DataFrame:
    """Checkpoint roots still on storage for jobs that do not retain them."""
    rooted = with_parts(files).where(F.col("checkpoint_root").isNotNull())
    per_root = rooted.groupBy("checkpoint_root").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.max("modified_ts").alias("last_modified"),
    ).withColumn("job_name", F.regexp_extract("checkpoint_root", ROOT_JOB_PATTERN, 1))
    unretained = jobs.where(~F.col("retain_checkpoints")).select("job_name", "job_id")
    return per_root.join(F.broadcast(unretained), on="job_name").select(
        "checkpoint_root", "job_id", "files", "bytes", "last_modified"
    )


# --- jobs over the listing table ---------------------------------------------------


def checkpoint_listing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root, operator and partition folder: latest version, files, bytes."""
    return checkpoint_listing_job_of(files_table(spark, data_dir))


def checkpoint_operators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per root and stateful operator: partitions, newest version, bytes, schema."""
    return checkpoint_operators_of(files_table(spark, data_dir))


def checkpoint_sst_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readable manifest entry, its size and whether its SST is listed."""
    return checkpoint_sst_manifest_of(files_table(spark, data_dir))


def orphan_sst_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed SST files that no readable manifest of their partition names."""
    return orphan_sst_files_of(files_table(spark, data_dir))


def corrupt_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """State-version files a restore would fail on, with the first problem."""
    return corrupt_manifests_of(files_table(spark, data_dir))


def state_version_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes each state version needs for a restore."""
    return state_version_bytes_of(files_table(spark, data_dir))


def uncommitted_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planned, committed and uncommitted micro-batches per root."""
    return uncommitted_batches_of(files_table(spark, data_dir))


def unretained_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roots left on storage by jobs that do not retain checkpoints."""
    return unretained_checkpoints_of(files_table(spark, data_dir), read_table(spark, data_dir, "job_configs"))


def restore_points_of(files: DataFrame) -> DataFrame:
    """Per checkpoint root: the newest state version, the newest one that a stopped job
    can be restored from, and how many micro-batches it then runs again.

    Version v is what micro-batch v - 1 left. It restores if that batch was committed and every state
    partition has a readable manifest for it whose SST files are all there.
    """
    folder = ["checkpoint_root", "operator_id", "partition_id"]
    partitions = _partition_files(with_parts(files)).select(*folder).distinct().groupBy("checkpoint_root").agg(F.count(F.lit(1)).alias("partitions"))
    versions = manifests(files).select(*folder, "version", "_entries")
    newest = versions.groupBy("checkpoint_root").agg(F.max("version").alias("newest_version"))
    needed = versions.where(F.col("_entries").isNotNull()).select(*folder, "version", F.explode_outer("_entries.dfsSstFileName").alias("dfs_file"), (F.size("_entries") == 0).alias("_whole"))
    present = sst_files(files).select(*folder, "dfs_file", F.lit(True).alias("_present")).distinct()
    whole = (
        needed.join(present, [*folder, "dfs_file"], "left")
        .groupBy(*folder, "version")
        .agg(F.bool_and(F.col("_whole") | F.coalesce("_present", F.lit(False))).alias("_whole"))
        .where("_whole")
        .groupBy("checkpoint_root", "version")
        .agg(F.count(F.lit(1)).alias("partitions"))
    )
    batches = files.select(
        F.regexp_extract("path", BATCH_PATTERN, 1).alias("checkpoint_root"),
        F.regexp_extract("path", BATCH_PATTERN, 2).alias("kind"),
        F.regexp_extract("path", BATCH_PATTERN, 3).try_cast("bigint").alias("batch"),
    )
    committed = batches.where("kind = 'commits'").select("checkpoint_root", (F.col("batch") + 1).alias("version")).distinct()
    restorable = whole.join(partitions, ["checkpoint_root", "partitions"]).join(committed, ["checkpoint_root", "version"])
    restore = restorable.groupBy("checkpoint_root").agg(F.max("version").alias("restore_version"))
    roots = partitions.select("checkpoint_root").join(newest, "checkpoint_root", "left").join(restore, "checkpoint_root", "left")
    planned = roots.join(batches.where("kind = 'offsets'").select("checkpoint_root", "batch"), "checkpoint_root", "left")
    again = F.col("batch").isNotNull() & (F.col("restore_version").isNull() | (F.col("batch") >= F.col("restore_version")))
    return planned.groupBy("checkpoint_root", "newest_version", "restore_version").agg(F.count_if(again).alias("rerun_batches"))


def restore_point_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each kept checkpoint can really be restored."""
    return restore_points_of(files_table(spark, data_dir))


def removable_files_of(files: DataFrame) -> DataFrame:
    """Files that a kept checkpoint no longer needs: ``path, checkpoint_root, size_bytes``.

    A root can still be restored from its newest restorable version afterwards, and files
    written since that version stay. Roots that can't be restored keep everything.
    """
    folder = ["checkpoint_root", "operator_id", "partition_id"]
    points = restore_points_of(files).where("restore_version is not null").select("checkpoint_root", "restore_version")
    kept = manifests(files).join(points.withColumnRenamed("restore_version", "version"), ["checkpoint_root", "version"])
    kept = kept.select(*folder, F.col("_entries.dfsSstFileName").alias("_named"), F.col("modified_ts").alias("_since"))
    state = state_parts(F.col("path"))
    listed = files.select(
        "path",
        "size_bytes",
        "modified_ts",
        F.coalesce(state["root"], F.regexp_extract("path", BATCH_PATTERN, 1)).alias("checkpoint_root"),
        state["operator_id"].alias("operator_id"),
        state["partition_id"].alias("partition_id"),
        F.regexp_extract("path", BATCH_PATTERN, 3).try_cast("bigint").alias("batch"),
        F.regexp_extract(state["rest"], VERSION_OR_CHECKSUM, 1).try_cast("bigint").alias("version"),
        sst_name(state["rest"]).alias("dfs_file"),
    )
    old_batch = F.col("batch") < F.col("restore_version") - 1
    old_version = F.col("version") < F.col("restore_version")
    old_table = ~F.array_contains("_named", F.col("dfs_file")) & (F.col("modified_ts") < F.col("_since"))
    old = listed.join(points, "checkpoint_root").join(kept, folder, "left").where(old_batch | old_version | old_table)
    return old.select("path", "checkpoint_root", "size_bytes").distinct()


def checkpoint_cleanup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checkpoint files that can go while every checkpoint stays restorable."""
    return removable_files_of(files_table(spark, data_dir))
