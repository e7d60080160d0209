"""Checkpoint paths and state-version manifests as columns.

A streaming checkpoint root holds ``offsets/<batch>``, ``commits/<batch>``, a
``metadata`` file and ``state/<operator>/<partition>/`` folders. Each state
version ``<v>.zip`` of a RocksDB-backed partition carries a manifest: the line
``v1``, a newline, and JSON naming the SST files the version needs
(``sstFiles: [{localFileName, dfsSstFileName, sizeBytes}]``). SST files live in
the partition's ``SSTs/`` folder.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ROOT_PATTERN = r"^(.*?)(/state/|/offsets/|/commits/|/metadata$)"
STATE_PATTERN = r"^(.*?)/state/([0-9]+)/([0-9]+)/(.*)$"
OPERATOR_PATTERN = r"^(.*?)/state/([0-9]+)/(.*)$"
VERSION_PATTERN = r"^([0-9]+)\.zip$"
SST_PATTERN = r"^SSTs/([^/]+)$"
BATCH_PATTERN = r"^(.*?)/(offsets|commits)/([0-9]+)$"

MANIFEST_SCHEMA = (
    "struct<sstFiles: array<struct<localFileName: string, dfsSstFileName: string, sizeBytes: bigint>>,"
    " _corrupt: string>"
)


def _nonempty(c: Column) -> Column:
    return F.when(c != F.lit(""), c)


def checkpoint_root(path: Column) -> Column:
    """The path up to its ``/state/``, ``/offsets/``, ``/commits/`` or final
    ``/metadata``; null for paths outside a checkpoint."""
    return _nonempty(F.regexp_extract(path, ROOT_PATTERN, 1))


def state_parts(path: Column) -> Column:
    """``struct(root, operator_id, partition_id, rest)`` for files under a
    digit-named ``state/<op>/<partition>/`` folder, else null."""
    matched = F.regexp_extract(path, STATE_PATTERN, 2) != F.lit("")
    return F.when(
        matched,
        F.struct(
            F.regexp_extract(path, STATE_PATTERN, 1).alias("root"),
            F.regexp_extract(path, STATE_PATTERN, 2).cast("int").alias("operator_id"),
            F.regexp_extract(path, STATE_PATTERN, 3).cast("int").alias("partition_id"),
            F.regexp_extract(path, STATE_PATTERN, 4).alias("rest"),
        ),
    )


def version_of(rest: Column) -> Column:
    """``v`` for a file named ``<v>.zip`` directly in a partition folder."""
    return _nonempty(F.regexp_extract(rest, VERSION_PATTERN, 1)).cast("bigint")


def sst_name(rest: Column) -> Column:
    """File name for ``SSTs/<name>`` inside a partition folder."""
    return _nonempty(F.regexp_extract(rest, SST_PATTERN, 1))


def parse_manifest(content: Column) -> Column:
    """The manifest's SST entries, or null when the text is missing, lacks the
    ``v1`` header line, is not one JSON object, or has no ``sstFiles`` array."""
    header_ok = F.coalesce(content.startswith("v1\n"), F.lit(False))
    body = F.substr(content, F.lit(4))
    # The reader ignores text after an object. Text that holds just one object is
    # still whole as the only element of a list and as a member of an object.
    listed = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<map<string, string>>")
    nested = F.from_json(F.concat(F.lit('{"manifest":'), body, F.lit("}")), "map<string, string>")
    one_object = (F.size(listed) == 1) & nested.isNotNull()
    parsed = F.from_json(body, MANIFEST_SCHEMA, {"columnNameOfCorruptRecord": "_corrupt", "mode": "PERMISSIVE"})
    return F.when(header_ok & one_object & parsed["_corrupt"].isNull(), parsed["sstFiles"])


def manifest_problem(content: Column) -> Column:
    """First problem with a manifest text: ``missing``, ``bad_header`` or
    ``bad_json``; null when it reads."""
    header_ok = F.coalesce(content.startswith("v1\n"), F.lit(False))
    return (
        F.when(content.isNull(), F.lit("missing"))
        .when(~header_ok, F.lit("bad_header"))
        .when(parse_manifest(content).isNull(), F.lit("bad_json"))
    )
