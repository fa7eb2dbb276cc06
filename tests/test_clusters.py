"""Groups of similar rows: whole, close to their own centre, and described by their flags."""

from __future__ import annotations

import random

import numpy as np

from easel.operators.clusters import cluster

FLAGS = [f"f{i}" for i in range(8)]
SCHEMA = "season int, episode int, " + ", ".join(f"{f} boolean" for f in FLAGS)


def test_rows_lie_nearest_to_their_own_centre(spark, tmp_folder):
    rng = random.Random(2)
    kinds = [[rng.random() < 0.5 for _ in FLAGS] for _ in range(3)]
    rows = [(1, i, *[f ^ (rng.random() < 0.05) for f in rng.choice(kinds)]) for i in range(300)]
    found = {r["episode"]: r for r in cluster(spark.createDataFrame(rows, SCHEMA), FLAGS, f"{tmp_folder}/groups", k=3).collect()}
    groups = {r["cluster"]: r for r in spark.read.parquet(f"{tmp_folder}/groups").collect()}
    assert len(found) == 300 and sorted(groups) == [1, 2, 3]
    assert groups[1]["size"] >= groups[2]["size"] >= groups[3]["size"] > 0
    centres = {c: np.array([g["shares"][f] for f in FLAGS]) for c, g in groups.items()}
    away = 0
    for _, episode, *flags in rows:
        distances = {c: np.linalg.norm(np.array(flags, float) - centre) for c, centre in centres.items()}
        assert abs(distances[found[episode]["cluster"]] - found[episode]["distance"]) < 1e-9
        away += distances[found[episode]["cluster"]] > min(distances.values()) + 1e-9
    assert away <= 3


def test_few_distinct_points_are_groups_of_their_own(spark, tmp_folder):
    rows = [(1, i, *[None if i == 0 else False] * 7, i == 4) for i in range(5)]
    found = cluster(spark.createDataFrame(rows, SCHEMA), FLAGS, f"{tmp_folder}/groups").collect()
    assert sorted((r["episode"], r["cluster"], r["distance"]) for r in found) == [(i, 1 + (i == 4), 0.0) for i in range(5)]
    assert cluster(spark.createDataFrame([], SCHEMA), FLAGS, f"{tmp_folder}/none").count() == 0
