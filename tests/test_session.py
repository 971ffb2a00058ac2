"""Where intermediate tables go."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tessera.session import scratch_path, shared_root


def test_scratch_paths_are_fresh_and_shared(spark):
    one, two = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert one != two and one.startswith(shared_root(spark)) and two.startswith(shared_root(spark))


def test_a_cluster_needs_a_shared_folder():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="spark://somewhere:7077")
    session = SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda name, default=None: default))
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(session)
