"""Manifests, vector codes and token counts against plain Python on small made-up rows."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import manifest, queries, vector_codes
from cohortlens.llm.token_counts import TokenCounter, token_count
from cohortlens.llm.tokens import tokenizer_path


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes, fanout):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([h(*levels[-1][i : i + fanout]) for i in range(0, len(levels[-1]), fanout)])
    return levels


@pytest.mark.parametrize("fanout", [2, 3, 8])
def test_manifest_equals_a_plain_tree(spark, fanout):
    sizes = {None: 1, "": 9, "a": 30, "b": 8, "é": 2}
    rows = [(i, g, f"text {i}" if i % 7 else None, "old") for i, g in enumerate(g for g, n in sizes.items() for _ in range(n))]
    rows += [(3, "a", "text 3", "old")] * 2  # a repeated row, whose id another group has too
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "id long, grp string, text string, root string").withColumn("leaf", manifest.row_digest("id", "text"))
    got = manifest.merkle_manifest(df, "leaf", "grp", "id", fanout).withColumn("folded", manifest.folded_root("leaf", "siblings"))
    got = got.withColumn("proof", manifest.proof_text("siblings")).collect()

    leaf = lambda r: h(f"{len(str(r[0]))}:{r[0]}", "-" if r[2] is None else f"{len(r[2])}:{r[2]}")
    trees = [plain_levels([leaf(r) for r in sorted((r for r in rows if r[1] == g), key=lambda r: r[0])], fanout) for g in sizes]
    top = plain_levels([t[-1][0] for t in trees], fanout)
    want = []
    for k, (g, tree) in enumerate(zip(sizes, trees)):
        for i, own in enumerate(tree[0]):
            proof = ""
            for levels, at in ((tree, i), (top, k)):
                for level in levels[:-1]:
                    run = level[at // fanout * fanout :][:fanout]
                    proof += "".join(run[: at % fanout] + run[at % fanout + 1 :])
                    at //= fanout
            want.append((own, tree[-1][0], top[-1][0], top[-1][0], proof))
    assert sorted((r["leaf"], r["subroot"], r["root"], r["folded"], r["proof"]) for r in got) == sorted(want)


def test_manifest_shows_changes_and_takes_empty_tables(spark):
    df = spark.range(40).select("id", (F.col("id") % 2).alias("grp"), manifest.row_digest("id").alias("leaf"))
    proved = manifest.merkle_manifest(df, "leaf", "grp", "id")
    assert proved.where(manifest.folded_root(manifest.row_digest(F.col("id") + 1), "siblings") == F.col("root")).count() == 0
    assert manifest.merkle_manifest(df.limit(0), "leaf", "grp", "id").count() == 0


def test_products_of_large_integers_are_exact():
    rng = np.random.default_rng(4)
    for most in (100, 1 << 27, 1 << 30):
        a, b = rng.integers(-most, most, (2, 5, 4)), rng.integers(-most, most, (2, 4, 6))
        assert (vector_codes.exact_products(a, b) == a @ b).all()


def plain_codes(vectors, parts, entries, rounds):
    width = len(vectors[0]) // parts
    cut = [[[int(np.floor(256.0 * x)) for x in v[p * width : (p + 1) * width]] for p in range(parts)] for v in vectors]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]
    distance = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    pick = lambda p, x: min(range(len(books[p])), key=lambda j: (distance(x, books[p][j]), j))
    for _ in range(rounds):
        picked = [[pick(p, v[p]) for p in range(parts)] for v in cut]
        for p in range(parts):
            for j in range(len(books[p])):
                own = [v[p] for v, c in zip(cut, picked) if c[p] == j]
                if own:
                    books[p][j] = [sum(xs) // len(own) for xs in zip(*own)]
    codes = [[pick(p, v[p]) for p in range(parts)] for v in cut]
    return codes, [sum(distance(v[p], books[p][c[p]]) for p in range(parts)) for v, c in zip(cut, codes)], books


def test_codes_equal_plain_arithmetic(spark):
    rng = random.Random(6)
    vectors = [[rng.choice([-1.5, 0.0, 0.25, 3.0, rng.uniform(-2, 2)]) for _ in range(8)] for _ in range(60)]
    vectors[5], vectors[9], vectors[20] = vectors[4], [70000.0] * 8, [-70000.5] * 8
    nan, inf = float("nan"), float("inf")
    odd = [(900, None, 1), (901, [nan] * 8, 1), (902, [1.0, None] * 4, 1), (903, [inf] * 8, 1), (904, [], 1), (905, [1.0] * 4, 1)]
    df = spark.createDataFrame([(i, v, i % 3 or None) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>, label int")
    df = df.repartition(5)
    books = vector_codes.train_codebooks(df, parts=4, entries=6, rounds=2)
    codes, errors, want = plain_codes(vectors, 4, 6, 2)
    assert books.tolist() == want
    coded = vector_codes.encode_vectors(df, books)
    sums = {k: sum(e for i, e in enumerate(errors) if (i % 3 or None) == k) for k in (None, 1, 2)}
    for most in (100, 1):  # sums sent to every task, and joined
        got = vector_codes.with_key_sum(coded, "label", "error", "total", most_keys=most, common=20 if most == 1 else 100).collect()
        assert {r["vec_id"]: (r["code"], r["error"], r["total"]) for r in got} == {
            i: ("".join(f"{c:02x}" for c in codes[i]), errors[i], sums[i % 3 or None]) for i in range(60)
        }
        assert len(got) == 60
    assert vector_codes.train_codebooks(df.where("vec_id >= 900 and vec_id < 905")) is None
    assert vector_codes.encode_vectors(df, None).count() == 0


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return tokenizer_path("byte_bpe_50k.json")


PIECES = [
    "'s", "'re", "'ll", "'", " ", "  ", "\n", "\t", "the", "hello", "é", "日本語", "123", "1", "!", "...", "<|endoftext|>", "<|endof", "text|>",
    " ", "aaaa", "----", "don't", "S", "'m", "'v", "e", "🙂", "՘",
]


def test_token_counts_equal_the_library(spark, vocabulary):
    from tokenizers import Tokenizer

    rng = random.Random(2)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(30))) for _ in range(3000)]
    texts += [None, "", "a" * 3000, "ab" * 2000 + " x", " " * 500 + "x", "日本" * 2000, "".join(rng.choices("abcdefgh", k=9000))]
    want = [len(e.ids) for e in Tokenizer.from_file(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    got = df.select("id", token_count("text", vocabulary).alias("n")).collect()
    assert [n for _, n in sorted(got)] == want
    # Texts longer than a window are counted in parts.
    data = "".join(t or "" for t in texts).encode()
    offsets = np.cumsum([0] + [len((t or "").encode()) for t in texts])
    assert TokenCounter(vocabulary).count(np.frombuffer(data, dtype=np.uint8), offsets, window=97).tolist() == want


def test_broken_utf8_counts_as_replaced(spark, vocabulary):
    df = spark.sql("select cast(x'61ff62' as string) as text union all select 'a�b'")
    assert len({r["n"] for r in df.select(token_count("text", vocabulary).alias("n")).collect()}) == 1


def test_jobs_return_one_row_for_each_input_row(spark, small_dir, vocabulary):
    n = spark.read.parquet(os.path.join(small_dir, "documents.parquet")).count()
    proved = queries.document_manifest(spark, small_dir)
    assert proved.count() == n and proved.where("verified").count() < n
    counted = queries.document_token_counts(spark, small_dir)
    assert counted.count() == n and counted.where("over_limit != (n_tokens > 512)").count() == 0
    assert queries.embedding_codes(spark, small_dir).where("length(code) = 32 and error >= 0").count() > 0
