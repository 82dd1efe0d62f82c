"""Exact expected visit counts for an absorbing Markov chain, using block elimination on a tiled matrix."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadlake.runtime import materialize

BLOCK_STATES = 1024


def expected_visits(
    transitions: DataFrame, block_size: int = BLOCK_STATES
) -> DataFrame:
    """Compute expected visits over walks of any length from transition probabilities (`origin`, `target`, `weight`).

    For transition matrix Q, this returns Q + Q^2 + Q^3 + ..., with one row per non-zero entry. Every walk must
    eventually be absorbed. States are hashed into blocks of about `block_size`, and each iteration adds the walks
    through one more pivot block k: Q[i, j] += Q[i, k] (I - Q[k, k])^-1 Q[k, j]. A task holds only those four
    tiles, so accuracy is not limited by the number of states or by a slowly mixing chain.
    """
    entries = materialize(transitions.select("origin", "target", "weight"))
    num_states = (
        entries.select(F.explode(F.array("origin", "target"))).distinct().count()
    )
    num_blocks = math.ceil(num_states / block_size)
    for pivot in range(num_blocks):
        tiles = _replicate_to_tiles(entries, pivot, num_blocks)
        entries = materialize(
            tiles.groupBy("tile_row", "tile_column").applyInPandas(
                _extend_walks, entries.schema
            )
        )
    return entries


def _replicate_to_tiles(entries: DataFrame, pivot: int, num_blocks: int) -> DataFrame:
    """Assign each entry to its tile, replicating pivot row and column entries to every tile that needs them."""

    def get_block_id(state_col: str) -> Column:
        return F.pmod(F.hash(state_col), F.lit(num_blocks))

    def explode_tile_indices(state_col: str) -> Column:
        all_blocks = F.sequence(F.lit(0), F.lit(num_blocks - 1))
        return F.explode(
            F.when(get_block_id(state_col) == pivot, all_blocks).otherwise(
                F.array(get_block_id(state_col))
            )
        )

    return (
        entries.withColumn("tile_row", explode_tile_indices("origin"))
        .withColumn("tile_column", explode_tile_indices("target"))
        .withColumns(
            {
                "from_tile": get_block_id("origin") == F.col("tile_row"),
                "to_tile": get_block_id("target") == F.col("tile_column"),
                "from_pivot": get_block_id("origin") == pivot,
                "to_pivot": get_block_id("target") == pivot,
            }
        )
    )


def _extend_walks(entries: pd.DataFrame) -> pd.DataFrame:
    def build_index(*state_series: pd.Series) -> pd.Index:
        return pd.Index(pd.concat(state_series).unique()).sort_values()

    def to_dense(
        mask: pd.Series, row_labels: pd.Index, col_labels: pd.Index
    ) -> np.ndarray:
        subset = entries[mask]
        matrix = np.zeros((len(row_labels), len(col_labels)))
        matrix[
            row_labels.get_indexer(subset.origin), col_labels.get_indexer(subset.target)
        ] = subset.weight
        return matrix

    origins = build_index(entries.origin[entries.from_tile])
    targets = build_index(entries.target[entries.to_tile])
    pivots = build_index(
        entries.origin[entries.from_pivot], entries.target[entries.to_pivot]
    )
    q_ij = to_dense(entries.from_tile & entries.to_tile, origins, targets)
    q_ik = to_dense(entries.from_tile & entries.to_pivot, origins, pivots)
    q_kk = to_dense(entries.from_pivot & entries.to_pivot, pivots, pivots)
    q_kj = to_dense(entries.from_pivot & entries.to_tile, pivots, targets)
    tile = q_ij + q_ik @ np.linalg.solve(np.eye(len(pivots)) - q_kk, q_kj)
    row_indices, col_indices = np.nonzero(tile)
    return pd.DataFrame(
        {
            "origin": origins[row_indices],
            "target": targets[col_indices],
            "weight": tile[row_indices, col_indices],
        }
    )
