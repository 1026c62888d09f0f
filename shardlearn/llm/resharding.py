"""Moving documents between shards: even sizes for the fewest moved bytes.

The bytes that each old shard sends to each new one are a minimum-cost flow
from the old sizes to the new capacities, where staying is free and moving
costs one per byte.  Documents then follow the flow by their position in the
old shard.  Only per-shard sums reach the driver.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.tables import saved, with_position

#: Share of all bytes, held by the smallest documents, that evens out the shards at the end.
FINE_SHARE = 0.1


def fewest_moves(sizes: Sequence[int], capacities: Sequence[int]) -> dict[tuple[int, int], int]:
    """Bytes that go from old shard i to new shard j, as {(i, j): bytes}.

    ``capacities`` add up to at least the sum of ``sizes``.  Solved by
    successive shortest paths on a network where shard i keeps its bytes for
    free and all moves pass one exchange at a cost of one per byte.
    """
    old, new = len(sizes), len(capacities)
    source, exchange, sink = old + new, old + new + 1, old + new + 2
    edges: list[list[int]] = []  # to, room left, cost; the reverse of edge e is e ^ 1
    out: list[list[int]] = [[] for _ in range(sink + 1)]

    def connect(a: int, b: int, room: int, cost: int) -> None:
        for start, edge in ((a, [b, room, cost]), (b, [a, 0, -cost])):
            out[start].append(len(edges))
            edges.append(edge)

    total = sum(sizes)
    for i, size in enumerate(sizes):
        connect(source, i, size, 0)
        if i < new:
            connect(i, old + i, total, 0)
        connect(i, exchange, total, 1)
    for j, capacity in enumerate(capacities):
        connect(exchange, old + j, total, 0)
        connect(old + j, sink, capacity, 0)

    while True:
        cost, via = {source: 0}, {}
        queue = deque([source])
        while queue:
            node = queue.popleft()
            for e in out[node]:
                to, room, price = edges[e]
                if room and cost[node] + price < cost.get(to, total + 1):
                    cost[to], via[to] = cost[node] + price, e
                    queue.append(to)
        if sink not in cost:
            break
        path, node = [], sink
        while node != source:
            path.append(via[node])
            node = edges[via[node] ^ 1][0]
        amount = min(edges[e][1] for e in path)
        for e in path:
            edges[e][1] -= amount
            edges[e ^ 1][1] += amount

    flow: dict[tuple[int, int], int] = {}
    leaving, arriving = [], []
    for i in range(old):
        for e in out[i]:
            to, moved = edges[e][0], edges[e ^ 1][1]
            if e % 2 == 0 and moved:
                if to == exchange:
                    leaving.append([i, moved])
                else:
                    flow[i, to - old] = moved
    for e in out[exchange]:
        if e % 2 == 0 and edges[e ^ 1][1]:
            arriving.append([edges[e][0] - old, edges[e ^ 1][1]])
    while leaving and arriving:
        amount = min(leaving[-1][1], arriving[-1][1])
        key = leaving[-1][0], arriving[-1][0]
        flow[key] = flow.get(key, 0) + amount
        for side in (leaving, arriving):
            side[-1][1] -= amount
            if not side[-1][1]:
                side.pop()
    return flow


def _follow(rows: DataFrame, quotas: dict[tuple[int, int], float]) -> DataFrame:
    """Deal the rows of each old shard to new shards in proportion to ``quotas``."""
    sums = {r[0]: r[1] for r in rows.groupBy("old_shard").agg(F.sum("size")).collect()}
    cuts = []
    for old, size in sums.items():
        shares = {j: q for (i, j), q in quotas.items() if i == old and q > 0} or {old: 1}
        at, scale = 0.0, size / sum(shares.values())
        for j, quota in sorted(shares.items(), key=lambda x: (x[0] != old, x[0])):
            cuts.append((old, at, at + quota * scale, j))
            at += quota * scale
        cuts[-1] = (old, cuts[-1][1], float(2 * size + 1), cuts[-1][3])
    plan = rows.sparkSession.createDataFrame(cuts, "_old int, _from double, _to double, shard int")
    middle = F.col("_position") + F.col("size") / 2
    return (
        with_position(rows, ["old_shard"], "_position", F.col("size"))
        .join(  # as many rows as there are pairs of shards, at most
            F.broadcast(plan),
            (F.col("old_shard") == F.col("_old")) & (middle >= F.col("_from")) & (middle < F.col("_to")),
        )
        .select(*rows.columns, "shard")
    )


def even_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Place ``docs`` in ``shards`` shards of nearly equal bytes, moving as few bytes as possible.

    ``docs`` has ``old_shard`` (int from 0; null counts as 0) and ``size``
    (bytes, above 0); other columns are kept.  Adds ``shard``.  Documents are
    not split, so shards differ by about the size of a small document: most
    documents follow the flow first, and the smallest ones, which hold
    ``FINE_SHARE`` of the bytes, then fill what is missing.
    An empty table stays empty.  ``docs`` is read several times and must give
    the same rows each time, so pass a stored table.
    """
    rows = docs.withColumn("old_shard", F.coalesce(F.col("old_shard"), F.lit(0)).cast("int"))
    level = F.floor(F.log2("size"))
    by_level = rows.groupBy("old_shard", level.alias("level")).agg(F.sum("size").alias("size")).collect()
    total = sum(r["size"] for r in by_level)
    if not total:
        return rows.withColumn("shard", F.lit(0)).limit(0)
    sizes = [0] * (1 + max(r["old_shard"] for r in by_level))
    levels: dict[int, int] = {}
    for r in by_level:
        sizes[r["old_shard"]] += r["size"]
        levels[r["level"]] = levels.get(r["level"], 0) + r["size"]
    flow = fewest_moves(sizes, [total * (j + 1) // shards - total * j // shards for j in range(shards)])
    fine, held = min(levels), 0
    for fine in sorted(levels):
        held += levels[fine]
        if held >= FINE_SHARE * total:
            break
    coarse = saved(_follow(rows.where(level > fine), flow), "coarse-shards")
    placed = {
        (r[0], r[1]): r[2] for r in coarse.groupBy("old_shard", "shard").agg(F.sum("size")).collect()
    }
    rest = {pair: amount - placed.get(pair, 0) for pair, amount in flow.items()}
    return coarse.unionByName(_follow(rows.where(level <= fine), rest))


def with_slots(placed: DataFrame) -> DataFrame:
    """Add ``slot``: the place of each row in its shard, gapless from 0."""
    return with_position(placed, ["shard"], "slot")


def stored_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text and its line end; a null text counts as empty."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def rewrite_changed(docs: DataFrame, placed: DataFrame, folder: str, doc_id: str = "doc_id") -> DataFrame:
    """Write the documents of every shard that gains or loses rows to ``folder/shard=N``.

    Shards without a move keep their old files.  Returns the changed shard numbers.
    """
    moved = placed.where(F.col("old_shard") != F.col("shard"))
    changed = moved.select(F.explode(F.array("old_shard", "shard")).alias("shard")).distinct()
    target = placed.join(changed, "shard").select(F.col(doc_id), F.col("shard").alias("shard"))
    docs.join(target, doc_id).write.partitionBy("shard").parquet(folder)
    return changed
