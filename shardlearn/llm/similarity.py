"""Groups of documents whose word n-gram sets have a high Jaccard similarity.

The join is exact.  All n-grams stand in one global order, from those that most
documents hold to the rarest.  Two similar sets then share one of their few
rarest n-grams, so only sets that do are compared.  They are stored in a prefix
tree in that order; walking the tree adds up the overlap with all members at
once, shares it between sets that begin alike, and gives up members that can no
longer reach the threshold with the length that remains.

N-grams that a single document holds never overlap.  They are only counted, and
a document with too many of them is similar to nothing and leaves the join early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shardlearn.llm.components import connected_components
from shardlearn.llm.tables import has_own_ids, saved, with_row_key
from shardlearn.llm.words import mixed, text_blocks, window_codes, word_codes

#: N-grams that one task compares at once; larger families are compared block by block.
FAMILY_BLOCK = 500_000
#: N-grams that one task counts at most, on average.
SHARD_GRAMS = 4_000_000
#: Cells of the table of n-grams by members that a task holds.
TABLE_CELLS = 1 << 26


def ngram_sets(texts: list[str | None], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-gram codes of each text, in text order, and how many each text has.

    A text with fewer words has one n-gram, its whole word sequence.
    """
    codes, counts = word_codes(texts)
    grams, owners = window_codes(codes, counts, words)
    for size in range(1, words):
        short = np.where(counts == size, counts, 0)
        if short.any():
            picked = np.repeat(counts == size, counts)
            extra, whose = window_codes(codes[picked], short, size)
            grams = np.concatenate((grams, extra ^ np.uint64(size)))
            owners = np.concatenate((owners, whose))
    order = np.lexsort((grams, owners))
    grams, owners = grams[order], owners[order]
    new = np.ones(len(grams), dtype=bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owners[1:] != owners[:-1])
    return grams[new], np.bincount(owners[new], minlength=len(texts))


def _sums(keys: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    """Sums of 64-bit values by key, modulo 2^64."""
    low = np.bincount(keys, weights=(values & np.uint64(0xFFFFFFFF)).astype(float), minlength=size)
    high = np.bincount(keys, weights=(values >> np.uint64(32)).astype(float), minlength=size)
    return low.astype(np.uint64) + (high.astype(np.uint64) << np.uint64(32))


def _digests(grams: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Two independent 64-bit sums per set, equal for equal sets."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return np.stack([_sums(owners, mixed(grams + np.uint64(i)), len(sizes)) for i in (1, 2)], axis=1)


def order_keys(grams: np.ndarray, uses: np.ndarray) -> np.ndarray:
    """One number per n-gram whose order is the global one: common n-grams first, the rarest last.

    The top byte falls with the number of documents that hold the n-gram, in
    steps of a quarter of a doubling; the rest is the n-gram's code.
    """
    level = np.minimum(4 * np.log2(uses), 255).astype(np.uint64)
    return ((np.uint64(255) - level) << np.uint64(56)) | (grams & np.uint64((1 << 56) - 1))


def _joined(parts: pd.Series, dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(parts), dtype=dtype)


def _by_shard(shard: np.ndarray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every shard that occurs, with the positions of its entries in order."""
    order = np.argsort(shard, kind="stable")
    bounds = np.searchsorted(shard[order], np.arange(shards + 1))
    for i in np.flatnonzero(np.diff(bounds)):
        yield int(i), order[bounds[i] : bounds[i + 1]]


def _shared_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """From all n-grams of one shard: the order keys of those that several documents hold."""
    parts = list(batches)
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    grams = _joined(rows["grams"], np.uint64)
    _, place, uses = np.unique(grams, return_inverse=True, return_counts=True)
    uses = uses[place]
    keys, shared = order_keys(grams, uses), uses > 1
    ends = np.cumsum(rows["grams"].map(len).to_numpy() // 8)
    counts, kept, start = [], [], 0
    for end, held in zip(ends, rows["counts"]):
        picked = shared[start:end]
        held = np.frombuffer(held, np.uint32)
        owners = np.repeat(np.arange(len(held)), held)[picked]
        counts.append(np.bincount(owners, minlength=len(held)).astype(np.uint32).tobytes())
        kept.append(keys[start:end][picked].tobytes())
        start = end
    yield pd.DataFrame({"block": rows["block"], "counts": counts, "grams": kept, "heads": rows["heads"]})


def _shared_sets(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The shared n-grams, in global order, of all documents of a block that can be similar to another."""
    docs, sizes = _joined(block["heads"].dropna(), np.int64).reshape(2, -1)
    held, grams = _joined(block["counts"], np.uint32), _joined(block["grams"], np.uint64)
    owners = np.repeat(np.arange(len(held)) % len(docs), held)
    grams = grams[np.lexsort((grams, owners))]
    counts = np.bincount(owners, minlength=len(docs))
    ends = np.cumsum(counts)
    able = np.flatnonzero((sizes > 0) & (100 * counts >= percent * sizes))
    return pd.DataFrame(
        {
            "doc": docs[able],
            "n": sizes[able],
            "grams": [grams[ends[i] - counts[i] : ends[i]].tobytes() for i in able],
        }
    )


def rarest(grams: np.ndarray, size: int, percent: int) -> np.ndarray:
    """The rarest n-grams of a set, of which it shares at least one with every similar set.

    ``grams`` are the shared ones among the set's ``size`` n-grams, in global order.
    """
    needed = -(-percent * size // 100)  # the least overlap with a similar set
    return grams[needed - 1 :]


def _neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Ties each document of a shard to the smallest one it is connected with by rare n-grams there."""
    parts = list(batches)
    if not parts:
        return
    rows = pd.concat(parts, ignore_index=True)
    grams = _joined(rows["grams"], np.uint64)
    ids, docs = np.unique(_joined(rows["docs"], np.int64), return_inverse=True)
    order = np.argsort(grams, kind="stable")
    grams, docs = grams[order], docs[order]
    opens = np.ones(len(grams), dtype=bool)
    opens[1:] = grams[1:] != grams[:-1]
    starts, group = np.flatnonzero(opens), np.cumsum(opens) - 1
    names, before = np.arange(len(ids)), None
    while before is None or (names != before).any():
        before = names.copy()
        np.minimum.at(names, docs, np.minimum.reduceat(names[docs], starts)[group])
        names = names[names]
    tied = names != np.arange(len(ids))
    yield pd.DataFrame({"a": ids[names[tied]], "b": ids[tied]})


def tree_links(
    trie: list[np.ndarray],
    probes: list[np.ndarray],
    trie_sizes: np.ndarray,
    probe_sizes: np.ndarray,
    percent: int,
) -> Iterator[tuple[int, np.ndarray]]:
    """For each set of ``trie`` by index, the indices of all similar sets in ``probes``.

    Sets are ascending order keys; n-grams that no other set holds may be left
    out of them, but count in the sizes.
    """
    if not (trie and probes):
        return
    every = trie if trie is probes else [*trie, *probes]
    codes, uses = np.unique(np.concatenate(every), return_counts=True)
    codes = codes[uses > 1]  # what only one set holds never overlaps
    shared = len(codes)
    step = max(1, TABLE_CELLS // max(shared, 1))

    def ranks(grams: np.ndarray) -> np.ndarray:
        place = np.searchsorted(codes, grams)
        return place[codes[np.minimum(place, shared - 1)] == grams] if shared else place[:0]

    ordered = [ranks(x) for x in trie]
    walk = sorted(range(len(trie)), key=lambda i: ordered[i].astype(">i4").tobytes())
    longest = max(map(len, ordered), default=0)
    found: list[list[np.ndarray]] = [[] for _ in trie]
    for at in range(0, len(probes), step):
        part = probes[at : at + step]
        table = np.zeros((shared, len(part)), dtype=np.uint8)
        for column, x in enumerate(part):
            table[ranks(x), column] = 1
        sizes = probe_sizes[at : at + step]
        # A branch of the tree: its depth, the members still in reach, and their overlap so far.
        branches = [(0, np.arange(len(part)), np.zeros(len(part), dtype=np.int64))]
        before = np.zeros(0, dtype=np.int64)
        for i in walk:
            path = ordered[i]
            common = min(len(path), len(before))
            same = path[:common] == before[:common]
            depth = common if same.all() else int(np.argmin(same))
            while branches[-1][0] > depth:
                branches.pop()
            top, members, overlap = branches[-1]
            if top < depth:
                overlap = overlap + table[np.ix_(path[top:depth], members)].sum(axis=0, dtype=np.int64)
                reach = 100 * (overlap + longest - depth) >= percent * sizes[members]
                members, overlap = members[reach], overlap[reach]
                branches.append((depth, members, overlap))
            reach = 100 * (overlap + len(path) - depth) >= percent * np.maximum(sizes[members], trie_sizes[i])
            members, overlap = members[reach], overlap[reach]
            if len(members):
                overlap = overlap + table[np.ix_(path[depth:], members)].sum(axis=0, dtype=np.int64)
                union = sizes[members] + trie_sizes[i] - overlap
                found[i].append(at + members[100 * overlap >= percent * union])
            before = path
    for i, hits in enumerate(found):
        yield i, np.concatenate(hits) if hits else np.zeros(0, np.int64)


def _with_company(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Indices of the sets that can be similar to another one.

    At least ``percent`` % of such a set's n-grams occur in other sets.  Sets
    that fail go, and with them their n-grams, until all that remain pass.
    """
    alive = np.arange(len(sets))
    while len(alive):
        lengths = np.array([len(sets[i]) for i in alive])
        _, where, uses = np.unique(
            np.concatenate([sets[i] for i in alive]), return_inverse=True, return_counts=True
        )
        common = np.add.reduceat((uses[where] > 1).astype(np.int64), np.cumsum(lengths) - lengths)
        passes = 100 * common >= percent * sizes[alive]
        if passes.all():
            break
        alive = alive[passes]
    return alive


def _family_links(family: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links within one block of a family, or between two: per document a group and a count."""
    sets = [np.frombuffer(x, np.uint64) for x in family["grams"]]
    ids, sizes, copies, sides = (family[c].to_numpy() for c in ("doc", "n", "copies", "side"))
    able = _with_company(sets, sizes, percent)
    alone = family["i"].iloc[0] == family["j"].iloc[0]
    left = able if alone else able[sides[able] == 0]
    right = left if alone else able[sides[able] == 1]
    group = np.arange(len(ids))
    links = np.zeros(len(ids), dtype=np.int64)
    trie = [sets[x] for x in left]
    probes = trie if alone else [sets[x] for x in right]
    for i, hits in tree_links(trie, probes, sizes[left], sizes[right], percent):
        own = left[i]
        others = right[hits]
        others = others[others != own]
        if len(others):
            links[own] += copies[others].sum()
            if not alone:
                links[others] += copies[own]
            joined = np.unique(np.append(group[others], group[own]))
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    linked = links > 0
    return pd.DataFrame({"a": ids[group[linked]], "b": ids[linked], "links": links[linked]})


def similar_groups(
    docs: DataFrame, words: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Connected groups of documents that share at least ``percent`` % of their n-grams.

    Returns per row: ``doc_id`` (an integer), ``n_shingles`` (distinct
    n-grams of ``words`` lower-case words), ``component_id`` (the smallest
    document it is linked with, directly or through others, itself included)
    and ``n_links`` (documents that it is similar to).  Null and empty texts have
    no n-grams and no links.  Rows with the same id or none are documents of
    their own; ``component_id`` is null if no document of the group has an id.
    Copies are collapsed first, so groups of copies of any size cost one
    comparison.
    """
    if not has_own_ids(docs, doc_id):
        keyed = with_row_key(docs.select(doc_id, text), doc_id, "_row")
        groups = similar_groups(keyed, words, percent, "_row", text)
        ids = keyed.select("_row", doc_id)
        firsts = keyed.select(F.col("_row").alias("component_id"), F.col(doc_id).cast("long").alias("_first"))
        return (
            groups.join(ids, "_row")
            .join(firsts, "component_id")
            .select(doc_id, "n_shingles", F.col("_first").alias("component_id"), "n_links")
        )
    rows = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for block in text_blocks(texts):
                grams, sizes = ngram_sets(texts[block], words)
                sums = _digests(grams, sizes).view(np.int64)
                yield pd.DataFrame(
                    {"doc": batch["doc"][block], "n": sizes, "high": sums[:, 0], "low": sums[:, 1]}
                )

    sets = saved(rows.mapInPandas(digest, "doc long, n long, high long, low long"), "sets")
    same = ["n", "high", "low"]
    classes = sets.where("n > 0").groupBy(*same).agg(F.min("doc").alias("first"), F.count("*").alias("copies"))
    members = saved(sets.join(classes, same, "left").select("doc", "n", "first", "copies"), "members")

    firsts = members.where("doc = first").select("doc", "n", "copies")
    total = firsts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shards = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), total // SHARD_GRAMS)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch["text"].tolist()
            for block in text_blocks(texts):
                grams, sizes = ngram_sets(texts[block], words)
                ids = batch["doc"][block].to_numpy(dtype=np.int64)
                order = np.argsort(ids)
                _, first = np.unique(_digests(grams, sizes)[order], axis=0, return_index=True)
                once = np.zeros(len(ids), dtype=bool)
                once[order[first]] = True  # copies in one block are dealt out once, with the smallest id
                grams, ids, sizes = grams[np.repeat(once, sizes)], ids[once], sizes[once]
                owners = np.repeat(np.arange(len(ids)), sizes)
                name = int(ids[0])
                parts = [(name % shards, name, b"", b"", np.stack([ids, sizes]).tobytes())]
                for i, own in _by_shard((grams % np.uint64(shards)).astype(np.int64), shards):
                    counts = np.bincount(owners[own], minlength=len(ids)).astype(np.uint32)
                    parts.append((i, name, counts.tobytes(), grams[own].tobytes(), None))
                yield pd.DataFrame(parts, columns=["shard", "block", "counts", "grams", "heads"])

    def deal_rarest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            ends = [rarest(np.frombuffer(x, np.uint64), n, percent) for x, n in zip(batch["grams"], batch["n"])]
            if ends:
                grams = np.concatenate(ends)
                ids = np.repeat(batch["doc"].to_numpy(dtype=np.int64), [len(x) for x in ends])
                parts = _by_shard((mixed(grams) % np.uint64(shards)).astype(np.int64), shards)
                yield pd.DataFrame(
                    [(i, ids[own].tobytes(), grams[own].tobytes()) for i, own in parts],
                    columns=["shard", "docs", "grams"],
                )

    packed = "block long, counts binary, grams binary, heads binary"
    able = saved(
        rows.mapInPandas(deal, f"shard int, {packed}")
        .repartitionById(shards, F.col("shard"))
        .mapInPandas(_shared_grams, packed)
        .groupBy("block")
        .applyInPandas(lambda block: _shared_sets(block, percent), "doc long, n long, grams binary")
        .join(firsts.select("doc", "copies"), "doc"),
        "shared-grams",
    )
    near = (
        able.mapInPandas(deal_rarest, "shard int, docs binary, grams binary")
        .repartitionById(shards, F.col("shard"))
        .mapInPandas(_neighbours, "a long, b long")
        .distinct()
    )
    families = saved(connected_components(near).join(able, F.col("node") == F.col("doc")).drop("node"), "families")
    blocks = F.ceil(F.sum(F.length("grams") / 8) / FAMILY_BLOCK).cast("int").alias("blocks")
    sizes = families.groupBy("component").agg(blocks)
    # Every pair of blocks meets once: a document goes to one place for each block of its family.
    own = F.pmod(F.xxhash64("doc"), F.col("blocks")).cast("int")
    placed = (
        families.join(sizes, "component")
        .withColumns({"own": own, "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))})
        .select(
            "component",
            "doc",
            "n",
            "copies",
            "grams",
            F.least("own", "other").alias("i"),
            F.greatest("own", "other").alias("j"),
            (F.col("own") > F.col("other")).cast("int").alias("side"),
        )
    )
    links = saved(
        placed.groupBy("component", "i", "j").applyInPandas(
            lambda family: _family_links(family, percent), "a long, b long, links long"
        ),
        "links",
    )
    groups = connected_components(links.select("a", "b"))
    counts = links.groupBy("b").agg(F.sum("links").alias("links"))
    return (
        members.join(groups, F.col("first") == F.col("node"), "left")
        .join(counts, F.col("first") == F.col("b"), "left")
        .select(
            F.col("doc").cast(dict(docs.dtypes)[doc_id]).alias(doc_id),
            F.col("n").alias("n_shingles"),
            F.coalesce("component", "first", "doc").alias("component_id"),
            (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        )
    )
