"""The ordered perceptron fold that runs inside Spark tasks.

This is the one piece of training that Spark's built-in operators cannot
express: a left fold over a shard's rows in order, where every step depends
on the weights the previous step left behind.  Everything around it
(sharding, ordering, averaging, scoring, error counting) is plain DataFrame
work.

Arithmetic follows a fixed order so results are reproducible to the bit:

* margin = 0.0 + x[0]*w[0] + x[1]*w[1] + ... summed left to right;
* prediction = +1.0 when margin >= 0.0, else -1.0 (zero predicts +1);
* factor = rate * (label - prediction), computed first;
* w[i] = w[i] + factor * x[i].

The loops are plain Python over floats: a running sum in this order is what
makes the result exact, and neither ``numpy.dot`` (pairwise, vectorised
summation) nor Python's compensated ``sum`` gives it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv


def _pass_width7(rows: Iterable[tuple], w: list, rate: float) -> list:
    w0, w1, w2, w3, w4, w5, w6 = w
    for x0, x1, x2, x3, x4, x5, x6, y in rows:
        m = 0.0 + x0 * w0 + x1 * w1 + x2 * w2 + x3 * w3 + x4 * w4 + x5 * w5 + x6 * w6
        p = 1.0 if m >= 0.0 else -1.0
        if p != y:
            c = rate * (y - p)
            w0 = w0 + c * x0
            w1 = w1 + c * x1
            w2 = w2 + c * x2
            w3 = w3 + c * x3
            w4 = w4 + c * x4
            w5 = w5 + c * x5
            w6 = w6 + c * x6
    return [w0, w1, w2, w3, w4, w5, w6]


def _pass_any_width(rows: Iterable[tuple], w: list, rate: float) -> list:
    w = list(w)
    for row in rows:
        m = 0.0
        for x, v in zip(row, w):
            m = m + x * v
        y = row[-1]
        p = 1.0 if m >= 0.0 else -1.0
        if p != y:
            c = rate * (y - p)
            w = [v + c * x for x, v in zip(row, w)]
    return w


def _ordered_pass(rows: Iterable[tuple], weights: list, rate: float) -> list:
    """One ordered pass over rows that hold their features and then their label."""
    return (_pass_width7 if len(weights) == 7 else _pass_any_width)(rows, weights, rate)


def perceptron_pass(flat: list, labels: list, weights: list, rate: float) -> list:
    """One ordered pass over rows given as a flat row-major feature list.

    ``flat`` holds ``len(labels) * len(weights)`` floats.  A fresh list is
    returned; the start weights are never changed in place.
    """
    if len(flat) != len(labels) * len(weights):
        raise ValueError("feature values do not match the row count times the width")
    return _ordered_pass(zip(*[iter(flat)] * len(weights), labels), weights, rate)


def packed_rows(flat: np.ndarray, labels: np.ndarray) -> bytes:
    """Rows as consecutive doubles: the features of a row, then its label."""
    return np.column_stack([flat.reshape(len(labels), -1), labels]).tobytes()


def parsed_lines(text: str, width: int) -> bytes:
    """Good example lines, cut after the label, as :func:`packed_rows`."""
    for ignored in " \t\r+":  # blanks around a number and plus signs, which the reader does not take everywhere
        text = text.replace(ignored, "")
    names = [str(i) for i in range(width + 1)]
    rows = csv.read_csv(
        pa.BufferReader(text.encode()), csv.ReadOptions(use_threads=False, column_names=names),
        convert_options=csv.ConvertOptions(column_types={name: pa.float64() for name in names}, null_values=[]))
    return np.column_stack([column.to_numpy() for column in rows.columns]).tobytes()


def iter_groups(batches: Iterable[pa.RecordBatch], key: str, order: str, width: int) -> Iterator:
    """Yield ``(key_value, flat, labels)`` runs from batches sorted by (key, order).

    A group may span several batches, so runs with the same key arrive one
    after another.  Row order is checked: it must rise strictly within a key.
    """
    last_key = None
    last_order = None
    for batch in batches:
        if batch.num_rows == 0:
            continue
        runs = pc.run_end_encode(batch.column(batch.schema.get_field_index(key)))
        orders = batch.column(batch.schema.get_field_index(order)).to_numpy(zero_copy_only=False)
        feats = batch.column(batch.schema.get_field_index("features"))
        flat = feats.flatten().to_numpy(zero_copy_only=False)
        if len(flat) != batch.num_rows * width or feats.null_count:
            raise ValueError(f"training rows must hold exactly {width} non-null features")
        labels = batch.column(batch.schema.get_field_index("label")).to_numpy(zero_copy_only=False)
        start = 0
        for k, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
            run_orders = orders[start:end]
            if k == last_key and last_order is not None and run_orders[0] <= last_order:
                raise ValueError("rows of a group are not in ascending order")
            if end - start > 1 and np.any(np.diff(run_orders) <= 0):
                raise ValueError("rows of a group are not in ascending order")
            last_key, last_order = k, run_orders[-1]
            yield k, flat[start * width:end * width], labels[start:end]
            start = end


def average(vectors: list, num: int) -> list:
    """``0.0 + v0[i]/P + v1[i]/P + ...``: each term divided first, added in order."""
    width = len(vectors[0])
    out = []
    for i in range(width):
        acc = 0.0
        for v in vectors:
            acc = acc + v[i] / num
        out.append(acc)
    return out


# Below this many keys at one row position, lockstep steps cost more than plain loops.
LOCKSTEP_MIN_KEYS = 32


def lockstep_train(groups: list, starts: list, epochs: int, rate: float, emit) -> Iterator[int]:
    """Train many independent groups for ``epochs`` passes each, in lockstep across groups.

    ``groups`` holds ``(flat, labels)`` float64 arrays per group (flat is
    row-major, ``len(labels) * width`` values) and ``starts`` their start
    weights.  Row t of every group that has one is processed in the same
    vector step, with exactly the scalar arithmetic: the margin summed left
    to right, the factor computed first, and weights changed only on a
    mistake.  Once fewer than ``LOCKSTEP_MIN_KEYS`` groups still have rows
    at a position, the rest of each pass finishes with the plain loop.
    ``emit(index, epoch, weights)`` is called after every pass of every
    group; the generator yields each finished epoch number, so a caller can
    hand results on between epochs.
    """
    if not groups:
        return
    width = len(starts[0])
    order = sorted(range(len(groups)), key=lambda g: -len(groups[g][1]))
    lengths = np.array([len(groups[g][1]) for g in order])
    # active[t] = number of groups (in length order) that have a row t.
    steps = int(lengths[0]) if len(lengths) else 0
    counts = np.searchsorted(-lengths, -np.arange(steps), side="left") if steps else np.array([], dtype=int)
    cut = int(np.searchsorted(-counts, -LOCKSTEP_MIN_KEYS, side="right")) if steps else 0
    # All rows in one array, groups in length order; row t of the first counts[t] groups is
    # gathered per step with one fancy index.
    xall = np.concatenate([groups[g][0] for g in order]).reshape(-1, width) if steps else np.zeros((0, width))
    yall = np.concatenate([groups[g][1] for g in order]) if steps else np.zeros(0)
    offsets = np.concatenate([[0], np.cumsum(lengths)[:-1]]).astype(np.int64)
    index = [offsets[:counts[t]] + t for t in range(cut)]
    xs = [np.ascontiguousarray(xall[i].T) for i in index]  # (width, a): one contiguous row per feature
    ys = [yall[i] for i in index]
    tails = [(groups[g][0][cut * width:].tolist(), groups[g][1][cut:].tolist()) for g in order]
    w = np.array([starts[g] for g in order], dtype=np.float64).T.copy()  # (width, groups)
    for e in range(epochs):
        for t in range(cut):
            a = counts[t]
            x, y, wa = xs[t], ys[t], w[:, :a]
            m = 0.0 + x[0] * wa[0]
            for i in range(1, width):
                m = m + x[i] * wa[i]
            p = np.where(m >= 0.0, 1.0, -1.0)
            wrong = p != y
            if wrong.any():
                c = rate * (y - p)
                # Rows predicted right keep their weights untouched, exactly as the plain loop does.
                wa[:] = np.where(wrong, wa + c * x, wa)
        w_rows = w.T
        for k, g in enumerate(order):
            flat, labels = tails[k]
            if labels:
                w[:, k] = perceptron_pass(flat, labels, w_rows[k].tolist(), rate)
            emit(g, e, w_rows[k].tolist())
        yield e
