"""Operators that judge or score single texts, against plain Python on small made-up rows."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cohortlens.llm import language_id, lattice_lm, quality_fm, quality_rules
from cohortlens.llm import text_blocks as text_blocks_module
from cohortlens.llm.text_blocks import text_blocks
from cohortlens.llm.tokens import tokenizer_path

WORD = r"[^\x20\x09-\x0D]+"
ODD_TEXTS = [None, "", " \n ", "one", "a b c d e f g h i j k", "x " * 3000, "é ü ñ\nç", "same line\nsame line\n same line", "#$% a&b !! ??", "A" * 5000]


def test_windows_equal_the_sets_of_word_tuples():
    texts = [t or "" for t in ODD_TEXTS] + ["a b c d e f", "q a b c d e"]
    hashes = []
    for block in text_blocks(pa.array(texts), block_bytes=64):
        found, bounds = block.windows(5)
        hashes += [found[lo:hi].tolist() for lo, hi in zip(bounds[:-1], bounds[1:])]
    names = {}
    for text, own in zip(texts, hashes):
        words = re.findall(WORD, text)
        tuples = [tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))]
        assert len(own) == len(tuples)
        for h, t in zip(own, tuples):
            assert names.setdefault(h, t) == t
    assert len(set(names.values())) == len(names)


def test_long_texts_in_parts_give_the_same(monkeypatch):
    """Texts of many parts against the same texts in one; parts end inside words, lines and characters."""
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "é", "語", "😀", " ", "\n", "word ", "#"], k=n)) for n in (3, 40, 900, 3000)] + ["語" * 500, "x" * 999 + "\n" + "x" * 999]

    def results():
        blocks = [next(iter(text_blocks(pa.array([t])))) for t in texts]
        return [
            (b.word_hash.tolist(), b.windows()[0].tolist(), {k: v.tolist() for k, v in quality_rules.measure(b).items()}, [(u.tolist(), n.tolist()) for u, n in language_id.ngram_counts(b)])
            for b in blocks
        ]

    whole = results()
    for module in (text_blocks_module, language_id):
        monkeypatch.setattr(module, "BLOCK_BYTES", 50)
    assert results() == whole


def test_ngram_counts_equal_plain_ones():
    """Every n-gram of the folded text has its own bucket, but for collisions."""
    texts = ["Ab 12\tab", "", "é", "ÉCOLE école"]
    block = next(iter(text_blocks(pa.array(texts))))
    buckets = {}
    for text, (used, counts) in zip(texts, language_id.ngram_counts(block), strict=True):
        folded = re.sub("[0-9]", "0", re.sub("[\x09-\x0D]", " ", text.lower()))
        plain = Counter(folded[i : i + n] for n in (1, 2, 3) for i in range(len(folded) - n + 1))
        assert sorted(counts.tolist()) == sorted(plain.values())
        buckets[text] = dict(zip(used.tolist(), counts.tolist(), strict=True))
    assert buckets["é"].keys() < buckets["ÉCOLE école"].keys()


def plain_measures(text):
    words, lines = re.findall(WORD, text), [x for x in text.split("\n") if re.search(WORD, x)]
    at = {}
    for i in range(len(words) - 4):
        at.setdefault(tuple(words[i : i + 5]), []).append(i)
    repeated = {i + k for where in at.values() if len(where) > 1 for i in where for k in range(5)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines), len(lines) - len(set(lines)), len(repeated))


def test_rule_ledger_equals_plain_measures(docs_of):
    rng = random.Random(3)
    texts = ODD_TEXTS + [" ".join(rng.choice("ab") for _ in range(40)) + "\n" for _ in range(20)]
    rows = quality_rules.rule_ledger(docs_of(list(enumerate(texts)))).collect()
    got = {r["doc_id"]: tuple(r[m] for m in quality_rules.MEASURES[:6]) for r in rows}
    assert got == {i: plain_measures(t or "") for i, t in enumerate(texts)}


def test_policies_and_ablation_read_only_the_ledger(docs_of):
    good = " ".join(f"word{i}" for i in range(30))
    ledger = quality_rules.rule_ledger(docs_of([(1, good), (2, "too short"), (3, good + " $$$$$$$$"), (4, None), (4, None)]))
    kept = {r["doc_id"] for r in quality_rules.apply_policy(ledger).where("kept").collect()}
    assert kept == {1}
    assert {r["doc_id"] for r in quality_rules.apply_policy(ledger, quality_rules.BASE).where("kept").collect()} == {1, 3}
    lost = {r["rule"]: (r["failed"], r["only_this"]) for r in quality_rules.rule_ablation(ledger).collect()}
    assert lost["symbols"] == (1, 1) and lost["few_words"] == (3, 3) and lost["shouting"] == (0, 0)
    assert quality_rules.quality_filter(docs_of([])).count() == 0


def test_language_of_unseen_texts(docs_of):
    rng = random.Random(1)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schu", "ver", "ung"]}  # two made-up languages

    def text(lang):
        return " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20))

    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb"] * 40)]
    train = docs_of(rows[:60]).withColumnRenamed("source", "lang")
    model = language_id.train_language_model(train)
    odd = [(100, None, "aa"), (101, "12 34 !", "aa"), (102, "", "aa")]
    found = {r["doc_id"]: r for r in language_id.identify_language(docs_of(rows[60:] + odd), model).collect()}
    assert all(found[i]["lang_pred"] == lang and 0.5 < found[i]["score"] <= 1 for i, _, lang in rows[60:])
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 for i, *_ in odd)
    assert language_id.train_language_model(train.limit(0)) is None


@pytest.fixture(scope="module")
def vocabulary():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    return tokenizer_path("byte_bpe_50k.tiktoken")


def test_lattice_sums_over_all_spellings():
    pieces = [b" ", b"a", b"b", b"ab", b" a", b" ab", b"ba"]
    scores = np.log(np.array([0.2, 0.1, 0.1, 0.2, 0.1, 0.2, 0.1]))
    table = lattice_lm.PieceTable(pieces, scores)
    weight = dict(zip(pieces, np.exp(scores)))

    def total(word):
        return 1.0 if not word else sum(p * total(word[len(s) :]) for s, p in weight.items() if word.startswith(s))

    def uses(word, piece):  # expected number of times, by listing all spellings
        def spellings(rest):
            return [[]] if not rest else [[s, *more] for s in pieces if rest.startswith(s) for more in spellings(rest[len(s) :])]
        every = spellings(word)
        return sum(s.count(piece) * math.prod(weight[x] for x in s) for s in every) / total(word)

    words = [b" abab", b" b", b" aab", b" ababababab"]
    block = next(iter(text_blocks(pa.array([w.decode() for w in words]))))
    assert np.allclose(np.exp(lattice_lm.word_scores(block, table)), [total(w) for w in words])
    want = [sum(uses(w, p) for w in words) for p in pieces]
    assert np.allclose(lattice_lm.expected_pieces(block, np.ones(4), table), want)


def test_long_words_are_summed_exactly():
    """Cut at places that no piece reaches over, and otherwise piece by piece, across windows."""
    pieces = [bytes([b]) for b in b" abcxyz"] + [b"ab", b"abab", b"xyz", b"c" * 30]
    weight = np.linspace(1, 2, len(pieces))
    table = lattice_lm.PieceTable(pieces, np.log(weight / weight.sum()))
    rng = random.Random(9)
    words = [" " + "ab" * 700, " " + "xyza" * 300, " " + "c" * 500, " ab", " " + "".join(rng.choices("abcxyz", k=2000))]

    def total(word):
        ways = [0.0]
        for end in range(1, len(word) + 1):
            ways.append(np.logaddexp.reduce([ways[end - len(p)] + s for p, s in zip(pieces, table.scores) if word[:end].encode().endswith(p)]))
        return ways[-1]

    block = next(iter(text_blocks(pa.array(words))))
    for window in (1 << 18, 64):
        old, lattice_lm.WINDOW_BYTES = lattice_lm.WINDOW_BYTES, window
        assert np.allclose(lattice_lm.word_scores(block, table), [total(w) for w in words])
        lattice_lm.WINDOW_BYTES = old
    # Expected pieces cover each word exactly: their lengths add up to the word's.
    expected = lattice_lm.expected_pieces(block, np.ones(len(words)), table)
    assert math.isclose(expected @ [len(p) for p in pieces], sum(map(len, words)))


def test_likelihood_of_whole_texts(docs_of, vocabulary):
    train, others = [(1, "The cat the"), (2, None), (2, None)], [(3, "the dog"), (None, ""), (1, "The cat the")]
    got = lattice_lm.score_texts(docs_of(train + others).withColumnRenamed("source", "score"), docs_of(train), vocabulary)
    assert got.columns == ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    counts = Counter(["the", "cat", "the", None, None, None])
    size = sum(counts.values()) + len(counts) + 1
    words = docs_of(train).sparkSession.createDataFrame([(b" the", 2), (b" cat", 1)], "word binary, n long")
    pieces = lattice_lm.read_pieces(vocabulary)
    table, end = lattice_lm.fit_scores(words, pieces, 3)
    score = dict(zip(pieces, table.scores))
    assert math.isclose(sum(map(math.exp, score.values())) + math.exp(end), 1)

    def total(word):  # over all spellings, each listed
        return 1.0 if not word else sum(math.exp(score[word[:n]]) * total(word[n:]) for n in range(1, len(word) + 1) if word[:n] in score)

    for r, (_, text) in zip(sorted(got.collect(), key=lambda r: r["n_tokens"]), sorted(train + others, key=lambda r: len((r[1] or "").split()))):
        tokens = [*(text or "").lower().split(), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), 6)
        assert math.isclose(r["base_score"], sum(math.log10((counts[t] + 1) / size) for t in tokens))
        assert math.isclose(r["score"], sum(math.log10(total(f" {t}".encode())) for t in tokens[:-1]) + end / math.log(10), rel_tol=1e-9)


def test_machine_scores_equal_all_pairs():
    rng = np.random.default_rng(2)
    m = quality_fm.FactorisationMachine(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    numbers, values = np.array([1, 4, 7, 2]), np.array([0.5, 1.0, -2.0, 3.0])
    pairs = sum(m.factors[i] @ m.factors[j] * x * y for k, (i, x) in enumerate(zip(numbers[:3], values)) for j, y in list(zip(numbers[:3], values))[:k])
    got, _ = m.logits(numbers, values, np.array([0, 3, 4, 4]))
    assert np.allclose(got, [0.3 + m.weights[numbers[:3]] @ values[:3] + pairs, 0.3 + 3 * m.weights[2], 0.3])


def test_quality_of_unseen_texts(spark, docs_of):
    rng = random.Random(5)
    calm = lambda: " ".join(rng.choice(["river", "stone", "walks", "slowly"]) for _ in range(30))
    rows = [(i, calm() if i % 3 else calm().upper().replace(" ", "!! ")) for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(100)] + [(7777, None)], "doc_id long, quality int")
    model = quality_fm.train_quality_model(docs_of(rows), labels)
    got = quality_fm.score_quality(docs_of(rows[100:] + [(200, None)]), model).collect()
    assert all((r["score"] >= 0.3) == (r["doc_id"] % 3 > 0) for r in got if r["doc_id"] < 200)
    assert all(0 <= r["score"] <= 1 for r in got)
    assert quality_fm.train_quality_model(docs_of(rows), labels.limit(0)) is None
