"""Corpus operators against plain Python versions, on small texts with odd rows."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shardlearn.llm import contamination, fertility, likelihood, packing, queries, repeats, resharding, similarity
from shardlearn.llm.tables import saved
from shardlearn.session import checkpoint_root

COLUMNS = "doc_id long, text string, lang string, source string, words string, old_shard int"


def corpus(count=120, seed=5):
    """Invented texts: random words, copies, near copies, shared passages, empty and null texts."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    passage = rng.choices(vocabulary, k=40)
    texts = [None, "", " \n\t ", "One", "one", "two words", "É é\x1cx 　 y", "a " * 3000]
    while len(texts) < count:
        words = rng.choices(vocabulary, k=rng.randint(3, 90))
        texts.append(" ".join(words))
        if rng.random() < 0.4:
            texts.append(" ".join(words).upper())
            for i in range(4):
                near = [*words, "changed"]
                near[rng.randrange(len(near))] = f"changed{i}"
                texts.append("\n".join(near))
        if rng.random() < 0.3:
            texts.append(" ".join(words[:9] + passage + words[9:]))
    return texts


def frame(spark, texts):
    rows = [(i, t, "en" if i % 3 else None, None, "clash", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fold(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("block, shard", [(2_000_000, 4_000_000), (150, 300)])
def test_similar_groups_equal_all_pairs(spark, monkeypatch, block, shard):
    monkeypatch.setattr(similarity, "FAMILY_BLOCK", block)
    monkeypatch.setattr(similarity, "SHARD_GRAMS", shard)
    texts = corpus()
    sets = []
    for text in texts:
        words = words_of(fold(text))
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    links = Counter()
    for a, x in enumerate(sets):
        for b, y in enumerate(sets):
            if a != b and x and y and 100 * len(x & y) >= 80 * len(x | y):
                links[a] += 1
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = similarity.similar_groups(frame(spark, texts), words=3, percent=80).collect()
    assert sum(links.values()) > 50
    assert {tuple(r) for r in found} == {(i, len(sets[i]), group[i], links[i]) for i in range(len(texts))}


def test_repeats_equal_scan_in_order(spark):
    texts = corpus()
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        words = words_of(text)
        gone = set()
        for start in range(len(words) - 19):
            window = tuple(words[start : start + 20])
            if window in seen:
                gone.update(range(start, start + 20))
            seen.add(window)
        expected[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    found = repeats.remove_repeats(frame(spark, texts)).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected
    assert sum(x[1] for x in expected.values()) > 500


def test_rows_without_an_id_of_their_own(spark):
    """Made-up texts: rows with no id or the same id are documents like all others."""
    rng = random.Random(9)
    one, two, other = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(n)) for n in (50, 25, 30))
    rows = [(None, two), (None, one), (7, one), (7, one), (7, two), (8, other), (None, other + " " + one), (9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)

    found = [tuple(r) for r in repeats.remove_repeats(docs).collect()]
    kept = [(None, two, 0), (None, one, 0), (None, other, 50), (7, "", 50), (7, "", 50), (7, "", 25), (8, "", 30)]
    expected = [(i, len(words_of(t)) + n, n, t) for i, t, n in [*kept, (9, "", 0)]]
    assert sorted(found, key=str) == sorted(expected, key=str)

    groups = [tuple(r) for r in similarity.similar_groups(docs, words=3, percent=80).collect()]
    expected = [(None, 23, 7, 1), (None, 48, 7, 2), (7, 48, 7, 2), (7, 48, 7, 2), (7, 23, 7, 1)]
    expected += [(8, 28, 8, 0), (None, 78, None, 0), (9, 0, 9, 0)]
    assert sorted(groups, key=str) == sorted(expected, key=str)


def test_pipeline_stages_treat_every_row(spark, scratch):
    """Made-up texts and a made-up password, in rows with no id or the same id."""
    words = [" ".join(f"{c}{i}" for i in range(40)) for c in "abcd"]
    secret = "password=abcdefghijklmnop"
    rows = [(None, words[0]), (None, f"{words[1]} {secret}"), (7, words[2]), (7, words[2]), (7, words[3]), (None, words[3])]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    spark.createDataFrame([("x", words[0])], "item_id string, text string").write.parquet(scratch + "/benchmark.parquet")
    for stage in (corpus_pipeline.keep_one_of_similar, corpus_pipeline.drop_contaminated, corpus_pipeline.blank_secrets):
        docs = saved(stage(spark, docs, scratch), "stage")
    left = sorted((r.text, r.doc_id) for r in docs.collect())
    assert left == [(f"{words[1]} [REDACTED]", None), (words[2], 7), (words[3], 7)]


@pytest.mark.parametrize("chars", [1_000_000, 400])
def test_passages_equal_window_search(spark, monkeypatch, chars):
    monkeypatch.setattr(contamination, "ITEM_CHARS", chars)
    texts = corpus()
    items = [(1, " ".join(words_of(texts[20])[:30])), (2, texts[25]), (3, "two, WORDS"), (4, None), (None, "é")]
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for name, text in items:
        words = pattern.findall(fold(text))
        for i in range(len(words) - min(13, len(words)) + 1 if words else 0):
            windows[tuple(words[i : i + 13])].add("" if name is None else str(name))
    expected = {}
    for i, text in enumerate(texts):
        words, hit, names = pattern.findall(fold(text)), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    names |= windows[tuple(words[k : k + size])]
                    hit.update(range(k, k + size))
        expected[i] = (len(words), len(hit), sorted(names))
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    found = contamination.find_passages(frame(spark, texts), benchmark)
    found = found.select("doc_id", "n_words", contamination.covered_words(), F.array_sort("items")).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == expected


@pytest.mark.parametrize("chars", [1_000_000, 10])
def test_rows_that_share_an_id_or_have_none_keep_their_own_passages(spark, monkeypatch, chars):
    monkeypatch.setattr(contamination, "ITEM_CHARS", chars)
    rows = [(1, "one two three"), (1, "four five"), (None, "one two three"), (None, "six"), (1, "four five")]
    benchmark = spark.createDataFrame([("a", "one two three"), ("b", "four five")], "item_id string, text string")
    found = contamination.find_passages(spark.createDataFrame(rows, "doc_id long, text string"), benchmark).collect()
    got = sorted((str(r["doc_id"]), r["n_words"], r["items"]) for r in found)
    assert got == [("1", 2, ["b"]), ("1", 2, ["b"]), ("1", 3, ["a"]), ("None", 1, []), ("None", 3, ["a"])]


def test_pieces_fill_sequences_without_gaps(spark):
    docs = frame(spark, corpus())
    pieces = packing.token_pieces(docs, capacity=64)
    by_doc = defaultdict(list)
    for r in pieces.collect():
        by_doc[r.doc_id].append((r.start, bytes(r.ids)))
    tokenizer = packing.word_tokens(packing.os.path.join(packing.os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).tokenizer
    for r in docs.collect():
        ids = b"".join(x for _, x in sorted(by_doc[r.doc_id]))
        whole = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [1]
        assert list(memoryview(ids).cast("I")) == whole
    stored = packing.saved(pieces.drop("ids"), "test-pieces")
    sequences = defaultdict(list)
    for r in packing.pack(stored, 64).collect():
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64


def test_plan_equals_best_fit_decreasing():
    rng = random.Random(1)
    for _ in range(200):
        capacity = rng.choice([1, 5, 17, 64])
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(0, 50))]
        rooms = []
        for length in sorted(lengths, reverse=True):
            fits = [i for i, room in enumerate(rooms) if room >= length]
            if fits:
                rooms[min(fits, key=lambda i: rooms[i])] -= length
            else:
                rooms.append(capacity - length)
        used = Counter()
        for run in packing.plan_best_fit(Counter(lengths), capacity):
            for i in range(run.to_rank - run.from_rank):
                used[run.first_sequence + i // run.per_sequence] += run.length
        assert sorted(capacity - x for x in used.values()) == sorted(rooms)


def test_flow_moves_as_little_as_possible():
    rng = random.Random(2)
    for _ in range(100):
        sizes = [rng.randint(0, 9) for _ in range(rng.randint(1, 5))]
        new = rng.randint(1, 5)
        room = [sum(sizes) * (j + 1) // new - sum(sizes) * j // new for j in range(new)]
        flow = resharding.fewest_moves(sizes, room)
        assert [sum(v for (i, _), v in flow.items() if i == k) for k in range(len(sizes))] == sizes
        assert [sum(v for (_, j), v in flow.items() if j == k) for k in range(new)] == room
        assert sum(v for (i, j), v in flow.items() if i == j) == sum(map(min, zip(sizes, room)))


def test_shards_are_even_and_changed_ones_are_written(spark, scratch):
    docs = frame(spark, corpus(400)).withColumn("old_shard", (F.col("doc_id") % 9 % 4).cast("int"))
    sized = resharding.saved(docs.select("doc_id", "old_shard", resharding.stored_size().alias("size")), "t")
    placed = resharding.saved(resharding.with_slots(resharding.even_shards(sized, 4)), "t")
    rows = placed.collect()
    totals, slots = Counter(), defaultdict(list)
    for r in rows:
        totals[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(rows) == docs.count()
    assert max(totals.values()) - min(totals.values()) < 0.1 * sum(totals.values()) / 4
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())
    changed = {r[0] for r in resharding.rewrite_changed(docs.drop("old_shard"), placed, scratch + "/new").collect()}
    written = spark.read.parquet(scratch + "/new")
    assert written.count() == sum(len(slots[s]) for s in changed)


def test_the_job_rewrites_the_shards_that_change(spark, scratch):
    docs = frame(spark, corpus(300)).withColumn("source", F.when(F.col("doc_id") % 3 == 0, "web").otherwise("books"))
    docs.unionByName(docs.where("doc_id = 5")).write.parquet(scratch + "/documents.parquet")
    files = Path(checkpoint_root(spark).removeprefix("file:")) / "shardlearn" / "llm" / "even-shards"
    before = set(files.glob("*"))
    rows = queries.even_document_shards(spark, scratch).collect()
    (written,) = set(files.glob("*")) - before
    changed = {s for r in rows if r.shard != r.old_shard for s in (r.shard, r.old_shard)}
    stored = Counter((r.shard, r.doc_id) for r in spark.read.parquet(str(written)).collect())
    assert len(rows) == docs.count() + 1 and changed
    assert stored == Counter((r.shard, r.doc_id) for r in rows if r.shard in changed)


def test_quality_measures(spark):
    texts = [*corpus(60), "x y z " * 40, "same line\nsame line\n\n \nother # $ line", "noise%%% " * 3 + "a b " * 40]
    for r in fertility.quality_measures(frame(spark, texts)).collect():
        words = words_of(texts[r.doc_id])
        windows = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.base_failed == (len(words) < 50 or 100 * len(covered) > 50 * len(words))
        assert not (r.base_failed and r.kept)


def test_likelihood_base_and_lattice(spark, monkeypatch):
    texts = corpus()
    for held in (500_000, 20):
        monkeypatch.setattr(likelihood, "FREQUENT", held)
        rows = likelihood.score_documents(frame(spark, texts), F.col("doc_id") % 3 != 0).collect()
        counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in [*words_of(fold(t)), None])
        total = sum(counts.values())
        for r in rows:
            words = [*words_of(fold(texts[r.doc_id])), None]
            base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in words)
            assert (r.n_tokens, r.n_known) == (len(words), sum(counts[w] > 0 for w in words))
            assert r.base_score == pytest.approx(base)
            assert r.score < 0
    lattice = likelihood.PieceLattice({"▁": -1.0, "a": -2.0, "b": -2.5, "ab": -3.0, "▁a": -1.5})
    ways = [-1 - 2 - 2.5, -1 - 3, -1.5 - 2.5]
    assert lattice.log_probability("ab") == pytest.approx(math.log(sum(map(math.exp, ways))))


def test_empty_tables(spark):
    none = frame(spark, []).limit(0)
    benchmark = spark.createDataFrame([], "item_id int, text string")
    assert similarity.similar_groups(none).isEmpty()
    assert repeats.remove_repeats(none).isEmpty()
    assert contamination.find_passages(none, benchmark).isEmpty()
    assert packing.pack_documents(none).isEmpty()
    assert likelihood.score_documents(none, F.lit(True)).isEmpty()
    assert resharding.even_shards(none.withColumn("size", F.lit(1)), 4).isEmpty()


def test_checksum_of_kept_text_is_stable():
    assert hashlib.sha256(repeats._kept("a  b\n", None)[2].encode()).hexdigest()[:8] == "c8687a08"
