"""Approximate nearest neighbour search for similar facilities, without a cross join.

Facilities are sorted along a Z-order curve, which keeps similar profiles close, and split into
bounded-size blocks that are searched exhaustively. Block boundaries separate some true neighbours,
so the search runs on several randomly rotated curves and keeps the closest candidates overall.
Blocks are assigned by row number rather than key range, so identical profiles cause no data skew.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    explode,
    floor,
    lit,
    pandas_udf,
    stddev_pop,
)

from gurney.operators.figures import pivot_daily_metrics
from gurney.operators.ordering import number_rows, top_k_per_group
from gurney.schemas import METRICS
from gurney.session import materialize

NUM_CURVES = 6
BLOCK_SIZE = 512


def build_metric_profiles(facts: DataFrame) -> DataFrame:
    """Return ``(installation_id, profile)``, where the profile z-scores the five metric means."""
    mean_cols = [avg(metric).alias(metric) for metric in METRICS]
    means = (
        pivot_daily_metrics(facts, METRICS)
        .groupBy("installation_id")
        .agg(*mean_cols)
        .dropna()
    )
    means = materialize(means)
    stats = means.agg(*(array(avg(name), stddev_pop(name)) for name in METRICS)).first()
    z_scores = [
        (col(metric) - mean) / stddev if stddev else lit(0.0)
        for metric, (mean, stddev) in zip(METRICS, stats)
    ]
    return means.select("installation_id", array(*z_scores).alias("profile"))


def find_nearest_peers(
    profiles: DataFrame,
    k: int = 5,
    n_curves: int = NUM_CURVES,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``(installation_id, position, peer_id, distance)`` for each facility's ``k`` peers.

    Distances are exact Euclidean distances. Increasing ``n_curves`` improves recall.
    """
    if block_size < 2 * (k + 1):
        raise ValueError("Blocks must hold at least twice as many facilities as k + 1.")
    n = max(profiles.count(), 1)
    n_blocks = -(-n // block_size)
    keyed = _with_z_order_keys(profiles, n_curves)
    numbered = number_rows(
        keyed, ["curve", "place", "installation_id"], "number", after=-1
    )
    block = floor(col("number") % n * n_blocks / n)
    candidates = _search_blocks(
        numbered.withColumn("block", block).drop("place"), k
    ).distinct()
    return top_k_per_group(
        candidates, ["installation_id"], ["distance", "peer_id"], k
    ).select("installation_id", "position", "peer_id", "distance")


def _with_z_order_keys(profiles: DataFrame, n_curves: int) -> DataFrame:
    """Replicate each profile once per ``curve`` and add its binary Z-order key as ``place``."""

    @pandas_udf("binary")
    def z_order_key(curve: pd.Series, profile: pd.Series) -> pd.Series:
        points = np.stack(profile)
        curve = curve.to_numpy()
        n_dims = points.shape[1]
        rng = np.random.default_rng(0)
        rotations = np.linalg.qr(rng.normal(size=(n_curves, n_dims, n_dims))).Q
        shifts = rng.uniform(0, 0.5, size=(n_curves, n_dims))
        rotated = np.einsum("ij,ijk->ik", points, rotations[curve])
        normalized = np.arctan(rotated / 8) / (2 * np.pi) + 0.25 + shifts[curve]
        coord_bytes = (normalized * 2**32).astype(">u4")[:, :, None].view(np.uint8)
        interleaved = (
            np.unpackbits(coord_bytes, axis=2)
            .transpose(0, 2, 1)
            .reshape(len(points), -1)
        )
        return pd.Series([key.tobytes() for key in np.packbits(interleaved, axis=1)])

    replicated = profiles.withColumn("curve", explode(lit(list(range(n_curves)))))
    return replicated.withColumn("place", z_order_key("curve", "profile"))


def _search_blocks(blocks: DataFrame, k: int) -> DataFrame:
    """Find each facility's ``k`` nearest neighbours within each of its blocks."""

    def search_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("installation_id")
        ids = block["installation_id"].to_numpy()
        points = np.stack(block["profile"])
        sq_distances = sum((coords[:, None] - coords) ** 2 for coords in points.T)
        np.fill_diagonal(sq_distances, np.inf)
        n_peers = min(k, len(ids) - 1)
        nearest = sq_distances.argpartition(n_peers, axis=1)[:, :n_peers]
        return pd.DataFrame(
            {
                "installation_id": ids.repeat(n_peers),
                "peer_id": ids[nearest].ravel(),
                "distance": np.sqrt(
                    np.take_along_axis(sq_distances, nearest, axis=1)
                ).ravel(),
            }
        )

    schema = "installation_id bigint, peer_id bigint, distance double"
    return blocks.groupBy("curve", "block").applyInPandas(search_block, schema)
