"""Partition-local connected components, computed on bounded blocks of edges."""

import sys
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Serialize this module's code with the task, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BATCHES_PER_BLOCK = 50


def leaders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield ``node, rank, leader`` batches from ``source, target, source_rank, target_rank`` edges.

    A node's leader is the lowest-ranked node in its connected component within one block of edges.
    """
    while block := list(islice(batches, _BATCHES_PER_BLOCK)):
        sources, targets, *ranks = (
            column.combine_chunks() for column in pa.Table.from_batches(block).columns
        )
        encoded = pa.concat_arrays([sources, targets]).dictionary_encode()
        endpoints = encoded.indices.to_numpy()
        node_ranks = np.empty(len(encoded.dictionary), np.int64)
        node_ranks[endpoints] = np.concatenate(ranks)
        rank_order = np.argsort(node_ranks)
        nodes = encoded.dictionary.take(rank_order)
        labels = label_components(
            *np.split(np.argsort(rank_order)[endpoints], 2), len(nodes)
        )
        yield pa.record_batch(
            {
                "node": nodes,
                "rank": node_ranks[rank_order][labels],
                "leader": nodes.take(labels),
            }
        )


def label_components(left: np.ndarray, right: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node in ``range(num_nodes)`` with the smallest node index in its connected component."""
    labels = np.arange(num_nodes)
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((next_labels := labels[labels]) != labels).any():
            labels = next_labels
    return labels
