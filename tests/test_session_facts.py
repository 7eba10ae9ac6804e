"""The session fact table: keys that exist, and reruns that add nothing."""

from __future__ import annotations

import os

from tidemark.operators.scd import INFERRED
from tidemark.plans import sessions
from tidemark.sources import snapshots
from tidemark.sources.tables import DIM_USER, read_dim_user


def test_every_fact_has_its_user_and_a_rerun_adds_nothing(spark, data_dir, scratch_dir):
    root, seen = os.path.join(data_dir, "odd"), []
    for _ in range(2):
        facts = sessions.session_facts_load(spark, root, out=scratch_dir)
        _, folder = snapshots.latest(spark, f"{scratch_dir}/dimension")
        users = spark.read.schema(DIM_USER).parquet(folder)
        assert facts.join(users, "user_sk", "left_anti").count() == 0
        members = users.where(users.user_sk.startswith(INFERRED))
        assert members.count() == members.select("user_sk").distinct().count() > 0
        assert members.where("name is null and country is null and user_bk is not null and _valid_from is null").count() == members.count()
        seen.append((facts.count(), users.count()))
    assert seen[0] == seen[1] and seen[0][1] > read_dim_user(spark, root).count()
