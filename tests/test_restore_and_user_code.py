"""Restore points, checks of state against its input, and user code that may throw.
Listings, records and state here are made up for the tests."""

import json

from pyspark.sql import functions as F
from keytide.plans.checkpoints import restore_points_of


def listing(spark, root, versions, ssts, commits, offsets, broken=()):
    """Files of a checkpoint with two partitions; ``broken`` names (partition, version)
    whose manifest is cut off."""
    files = [(f"{root}/metadata", "{}")]
    for part in (0, 1):
        for v in versions:
            text = "v1\n" + json.dumps({"sstFiles": [{"localFileName": "a", "dfsSstFileName": f"{v}.sst", "sizeBytes": 1}], "numKeys": 1})
            files.append((f"{root}/state/0/{part}/{v}.zip", text[:30] if (part, v) in broken else text))
        files += [(f"{root}/state/0/{part}/SSTs/{v}.sst", None) for v in ssts]
    files += [(f"{root}/commits/{b}", None) for b in commits] + [(f"{root}/offsets/{b}", None) for b in offsets]
    return spark.createDataFrame([(p, 1, c) for p, c in files], "path string, size_bytes long, content string").withColumn("modified_ts", F.current_timestamp())


def test_a_version_counts_only_if_every_partition_has_it(spark):
    roots = {
        "s://c/whole/1": {},
        "s://c/broken/1": {"broken": [(1, 3)]},
        "s://c/missing/1": {"ssts": [1]},
        "s://c/uncommitted/1": {"commits": [0]},
        "s://c/never/1": {"commits": []},
    }
    usual = {"versions": [1, 2, 3], "ssts": [1, 2, 3], "commits": [0, 1, 2], "offsets": [0, 1, 2, 3]}
    files = None
    for root, other in roots.items():
        one = listing(spark, root, **(usual | other))
        files = one if files is None else files.unionByName(one)
    found = {r.checkpoint_root.split("/")[3]: tuple(r)[1:] for r in restore_points_of(files).collect()}
    assert found == {"whole": (3, 3, 1), "broken": (3, 2, 2), "missing": (3, 1, 3), "uncommitted": (3, 1, 3), "never": (3, None, 4)}
