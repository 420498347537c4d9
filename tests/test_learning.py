"""Tests for learned models: accuracy on held-out ratings and complete results on edge cases."""

import math

import numpy as np
import pytest
from halfstar.learning.kmeans import sparse_kmeans
from halfstar.learning.latent import fit_latent
from halfstar.learning.neighbours import find_nearest_neighbours
from halfstar.plans import splitting_sql
from tests.support import assert_rows, create_df, run_sql

RATING_COLUMNS = ["user_id", "item_id", "rating", "ts"]


@pytest.fixture(scope="module")
def supplied_dir(data_root):
    return str(data_root / "sf0.01")


def holdout(data_dir):
    splits_pdf = run_sql(splitting_sql.HOLDOUT_SPLIT, data_dir).to_pandas()
    return [
        to_sorted_tuples(splits_pdf[splits_pdf.split == split])
        for split in ("dev", "validation")
    ]


def to_sorted_tuples(ratings_pdf):
    return sorted(ratings_pdf[RATING_COLUMNS].itertuples(index=False, name=None))


def root_mean_square(errors):
    return math.sqrt(np.mean(errors**2))


def test_latent_factors_recover_synthetic_clusters_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    pairs = [
        (user, int(item)) for user in range(400) for item in [0, *rng.choice(40, 12)]
    ]
    rows = [(u, i, 4.5 if u % 2 == i % 2 else 1.5, 0) for u, i in pairs]
    rows += [(user, 0, 3.0, 0) for user in range(400, 3_000)]

    def compute_neighbours(num_partitions, broadcast_threshold):
        session = spark.newSession()
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_threshold)
        model = fit_latent(
            create_df(session, rows).repartition(num_partitions), rank=3, iterations=3
        )
        return find_nearest_neighbours(model.items, k=5)

    baseline = compute_neighbours(1, "10mb").collect()
    assert len(baseline) == 200 and all(
        row.item_id % 2 == row.neighbour_id % 2 for row in baseline
    )
    assert_rows(compute_neighbours(7, "-1"), baseline)


def test_sparse_kmeans_handles_high_dimensional_input(spark):
    rows = [
        (point, f"own {point} {i}", 0.01) for point in range(60) for i in range(200)
    ]
    rows += [
        (point, tag, 9.0 * (point % 2))
        for point in range(60)
        for tag in ("shared", None)
    ]
    clusters_df = sparse_kmeans(
        create_df(spark, rows, "point LONG, dimension STRING, value DOUBLE"), 2
    )
    assignments = {(point % 2, cluster) for point, cluster in clusters_df.collect()}
    assert assignments in ({(0, 0), (1, 1)}, {(0, 1), (1, 0)})
