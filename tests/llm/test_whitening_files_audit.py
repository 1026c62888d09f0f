"""Whitening, token files and the filter audit against plain Python versions, with odd rows."""

import math
import random
import re
from itertools import permutations
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shardlearn.llm import filteraudit, queries, tokenfiles, whitening


def table_folder(folder, **tables):
    """Write tables the way the jobs read them."""
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


# -- whitening


def test_polynomial_roots_and_vectors_of_known_matrices():
    rng = np.random.default_rng(3)
    rows = rng.integers(-9, 9, (40, 6)).astype(object)
    matrix = rows.T @ rows
    polynomial = whitening.characteristic_polynomial(matrix)
    exact = np.linalg.eigvalsh(matrix.astype(float))[::-1]
    assert polynomial[0] == 1 and math.isclose(polynomial[-1], np.linalg.det(matrix.astype(float)), rel_tol=1e-9)
    value = np.zeros((6, 6), object)
    for coefficient in polynomial:
        value = value @ matrix + coefficient * np.eye(6, dtype=int).astype(object)
    assert not value.any()  # a matrix is a root of its own polynomial
    for k, value in enumerate(exact, 1):
        found = whitening.root(polynomial, k)
        assert math.isclose(found, value, rel_tol=1e-12)
        vector = whitening.null_vectors(matrix, found, 1)[:, 0]
        assert np.allclose(matrix.astype(float) @ vector, value * vector, atol=1e-9 * exact[0] * abs(vector).max())
    # Roots 5, 5, 2 and 0.
    assert [whitening.root([1, -12, 45, -50, 0], k) for k in (1, 2, 3, 4)] == pytest.approx([5, 5, 2, 0], rel=1e-30)
    assert whitening.roots_above([1, -12, 45, -50, 0], Fraction(2)) == 2


def test_scatter_is_exact_for_large_entries():
    rows = np.random.default_rng(1).integers(-(1 << 61), 1 << 61, (50, 3))
    expected = sum(np.outer(r, r) for r in rows.astype(object))
    assert (whitening.scatter(rows) == expected).all()


def embeddings(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, x string, whitened int").repartition(3)


def test_whitened_embeddings(spark, scratch):
    rng = np.random.default_rng(7)
    vectors = (rng.normal(size=(60, 5)) * [4, 3, 2, 1, 0]).astype(np.float32).tolist()
    rows = [(i, v, "clash", 1) for i, v in enumerate(vectors)]
    rows += [(3, vectors[3], None, None), (None, vectors[4], None, None), (61, vectors[5], None, None)]
    bad = [None, [], [1.0], [None, 1.0, 1.0, 1.0, 1.0], [math.nan] * 5, [1.0, 1.0, math.inf, 1.0, 1.0]]
    rows += [(100 + i, v, None, None) for i, v in enumerate(bad)]
    got = queries.whitened_embeddings(spark, table_folder(scratch, embeddings=embeddings(spark, rows))).toPandas()
    assert len(got) == 63 * 4  # the last entry never varies

    x = np.floor(64 * np.array(vectors, float)) + 1_000_000
    fit = np.unique(x, axis=0)
    centred = fit - fit.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / len(fit))
    values, components = values[:0:-1], components[:, :0:-1]
    assert set(got["n"]) == {len(fit)} and got["identity_error"].max() < 1e-10
    for (vec_id, component), own in got[got["vec_id"] < 60].groupby(["vec_id", "component"]):
        row, c = x[int(vec_id)], int(component) - 1
        expected = (row - fit.mean(axis=0)) @ components[:, c] / math.sqrt(values[c])
        assert np.allclose(own["whitened"].abs(), abs(expected), atol=1e-9)
        assert np.allclose(own["explained"], values[c] / values.sum())
        assert set(own["deviation"]) == {sum((len(fit) * int(a) - int(s)) ** 2 for a, s in zip(row, fit.sum(axis=0)))}
    signs = got[(got["component"] == 1) & (got["vec_id"] < 60)].groupby("vec_id")["whitened"].first()
    plain = (x - fit.mean(axis=0)) @ components[:, 0]
    assert abs(np.sign(signs.to_numpy()) @ np.sign(plain)) == 60  # one sign for all rows


def test_whitening_without_variance_or_rows(spark, scratch):
    same = embeddings(spark, [(i, [1.0, 2.0], None, None) for i in range(3)])
    model = whitening.fit(same)
    assert (model.rows, model.values) == (1, [])
    assert [r["deviation"] for r in whitening.whiten(same, model).collect()] == [0, 0, 0]
    none = embeddings(spark, [(1, None, None, None)])
    assert queries.whitened_embeddings(spark, table_folder(scratch, embeddings=none)).collect() == []


def test_equal_variances_give_perpendicular_components(spark):
    rows = [(i, [float(s if j == a else 0) for j in range(3)], None, None) for i, (a, s) in enumerate((a, s) for a in range(3) for s in (-1, 1))]
    model = whitening.fit(embeddings(spark, rows))
    assert len(model.values) == 3 and model.identity_error < 1e-12
    assert np.allclose(model.components @ model.components.T, np.eye(3))


# -- token files

ODD_TEXTS = [None, "", " ", "\n\n One  two\tthree\r\n", "don't  STOP!? <|endoftext|> x", "é\x0b\x1cx　 漢字 #1's '", "a " * 40_000]


def random_texts(count):
    rng = random.Random(4)
    marks = [*"ab'sABt1.,!é \n\t\r\x0b\x1c　ß漢#$", "  ", "'re", " 'll", "<|endoftext|>", "\U0001f600", "́"]
    return ["".join(rng.choices(marks, k=rng.randint(0, 14))) for _ in range(count)]


def test_pieces_have_the_ids_of_the_whole_text():
    path = f"{__import__('os').environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    tokenizer, known = Tokenizer.from_file(path), tokenfiles.text_tokens(path)
    for text in random_texts(20_000) + ODD_TEXTS[1:]:
        assert known.ids(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, known.width).tobytes(), text


@pytest.mark.parametrize("count", [0, 1, 4, 1001])
def test_ranks_survive_packing(count):
    ranks = np.random.default_rng(count).choice([0, 255, 256, 65_535, 65_536, 2**24, 2**32 - 1], count).astype(np.uint32)
    control, data = tokenfiles.packed_ranks(ranks)
    assert len(control) == -(-count // 4)
    assert (tokenfiles.unpacked_ranks(control, data, count) == ranks).all()


@pytest.mark.parametrize("block", [1 << 16, 5])
def test_stored_token_ids(spark, scratch, monkeypatch, block):
    import os
    import zlib

    monkeypatch.setattr(tokenfiles, "BLOCK_IDS", block)
    texts = ODD_TEXTS + random_texts(200)
    rows = [(7 * i % 1000 - 50, t, "clash", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int").repartition(3)
    got = queries.stored_token_ids(spark, table_folder(scratch, documents=docs)).collect()
    tokenizer, start, expected = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"), 0, set()
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.add((doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert {tuple(r) for r in got} == expected and len(got) == len(rows)


def test_token_files_with_shared_and_missing_ids_and_without_rows(spark, scratch):
    rows = [("b", "two"), (None, "one"), ("b", "three"), ("b", "two"), ("a", None)]
    tokenfiles.write_token_files(spark.createDataFrame(rows, "name string, body string"), f"{scratch}/some", doc_id="name", text="body")
    got = tokenfiles.read_token_files(spark, f"{scratch}/some", "name").orderBy("start").collect()
    assert [r["name"] for r in got] == [None, "a", "b", "b", "b"]
    assert [r["start"] for r in got] == list(np.cumsum([0] + [r["n_tokens"] for r in got])[:-1])
    tokenfiles.write_token_files(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none")
    assert tokenfiles.read_token_files(spark, f"{scratch}/none").collect() == []


# -- filter audit


def failures(rows):
    """The letters of the filters that each (doc_id, text, source) fails, by the plain rules."""
    out = []
    for doc_id, text, _ in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        failed = {
            "A": len(words) < 50,
            "B": 100 * len(set(words)) < 65 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search("[#$%&*|]", text)),
            "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, _ in rows),
        }
        out.append({k for k, v in failed.items() if v})
    return out


def test_filter_interactions_equal_applying_every_order(spark, scratch):
    rng = random.Random(9)
    texts = [None, "", "é" * 10, " a\x0b b "]
    for _ in range(60):
        words = [f"w{rng.randrange(rng.choice([20, 400]))}" for _ in range(rng.choice([10, 49, 50, 51, 90]))]
        texts.append(" ".join(words + rng.choices(["", "A" * 12, "#", "x|y"], [5, 2, 1, 1])))
    rows = [(i, rng.choice(texts), rng.choice(["web", "books", "", None])) for i in range(150)]
    rows += [rows[5], (None, rows[6][1], "web"), (3, "other", "web"), (None, None, None)]
    labels = [(i, rng.choice([0, 1, None]), rng.choice([0, 1])) for i in range(0, 200, 2)] + [(4, 1, 1), (4, 0, 0)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "doc_id long, text string, source string, mask string, rows int")
    folder = table_folder(scratch, documents=docs.repartition(4), labels=spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    got = {(r["part"], r["filter_order"], r["step"]): r.asDict() for r in queries.filter_interactions(spark, folder).collect()}

    good = {i for i, quality, _ in labels if quality == 1}
    toxic = {i for i, _, t in labels if t == 1}
    failed = failures(rows)
    parts = {r[2] or "" for r in rows}
    assert len(got) == 600 * len(parts)
    for part in parts:
        own = [(r[0], f) for r, f in zip(rows, failed) if (r[2] or "") == part]
        shapley, expected = dict.fromkeys("ABCDE", 0), {}
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, letter in enumerate(order, 1):
                removed = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                shapley[letter] += len(removed)
                expected[order, step] = {
                    "kept": len(left), "removed": len(removed),
                    "redundant": sum(letter in f for _, f in own) - len(removed),
                    "unique_fails": sum(f == {letter} for _, f in own),
                    "good_lost": sum(i in good for i, _ in removed), "toxic_lost": sum(i in toxic for i, _ in removed),
                }
        for (order, step), counts in expected.items():
            row = got[part, order, step]
            assert {k: row[k] for k in counts} == counts and row["shapley"] == shapley[order[step - 1]]


def test_counts_beyond_32_bits_do_not_run_into_each_other():
    total = (1 << 40) * filteraudit.step_outcomes(0b00101) + 3 * filteraudit.step_outcomes(0)
    counts = filteraudit.unpacked(total)
    assert counts[filteraudit.ORDERS.index("ABCDE"), 2].tolist() == [3, 0, 1 << 40]


def test_filter_audit_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filteraudit.audit(docs, labels).collect() == []
