"""Operators over whole corpora, against brute force and exact round trips on made-up rows."""

import gzip
import os
import random
import re
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo

from cohortlens.llm import fingerprints, ngram_join, packing, source_mixing, url_cascade, warc
from cohortlens.llm.tokens import tokenizer_path


def near_texts(seed=4, n=60):
    rng = random.Random(seed)
    base = [[f"w{rng.randrange(500)}" for _ in range(60)] for _ in range(6)]
    out = []
    for _ in range(n):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(3)):
            words[rng.randrange(60)] = "changed"
        out.append(" ".join(words))
    return out + [None, "", "one two", "one two", "a b c d e"]


def windows(text):
    words = (text or "").split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def similar(a, b):
    x, y = windows(a), windows(b)
    return (a or "") == (b or "") or bool(x | y) and len(x & y) >= 0.8 * len(x | y)


@pytest.mark.parametrize("part", [1024, 4])
def test_join_equals_brute_force(docs_of, monkeypatch, part):
    monkeypatch.setattr(ngram_join, "PART_TEXTS", part)  # 4: groups are dealt out in many parts
    texts = near_texts()
    n = len(texts)
    label, links = list(range(n)), [0] * n
    for i in range(n):
        for j in range(n):
            if i != j and similar(texts[i], texts[j]):
                links[i] += 1
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    docs = docs_of(list(enumerate(texts)))
    got = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in ngram_join.ngram_jaccard_join(docs).collect()}
    assert got == {i: (label[i], links[i]) for i in range(n)}
    # Without counting links, pairs that are connected already are skipped; the classes stay the same.
    classes = docs.select("doc_id", ngram_join.text_key("text").alias("key")).join(ngram_join.text_classes(docs), "key")
    assert {r["doc_id"]: r["class_id"] for r in classes.collect()} == {d: c for d, (c, _) in got.items()}


def test_one_document_of_each_class_stays(docs_of):
    rows = [(3, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (None, "other words here"), (5, None), (6, "")]
    kept = ngram_join.drop_near_duplicates(docs_of(rows).withColumn("key", F.lit(1)))
    assert kept.columns == ["doc_id", "text", "source", "key"]
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["2", "5", "None"]
    assert ngram_join.drop_near_duplicates(docs_of([])).count() == 0


def test_fingerprints_and_matches(docs_of):
    texts = near_texts()
    docs = docs_of(list(enumerate(texts)))
    prints = {r["doc_id"]: r["f"] for r in docs.select("doc_id", fingerprints.fingerprint(F.col("text")).alias("f")).collect()}
    assert prints[62] == prints[63] and prints[60] == prints[61] and prints[0] != prints[62]
    both = docs.sparkSession.createDataFrame([(prints[i], prints[i - 1], i) for i in range(1, 65)], "a binary, b binary, i int")
    for r in both.select("i", fingerprints.likeness("a", "b").alias("near")).collect():
        x, y = windows(texts[r["i"]]), windows(texts[r["i"] - 1])
        assert abs(r["near"] - (len(x & y) / len(x | y) if x | y else 1)) < 0.2  # over four standard errors
    wanted = docs.where("doc_id % 20 = 0")
    got = {(r["wanted_id"], r["corpus_id"]) for r in fingerprints.match_fingerprints(wanted, docs).collect()}
    first = [next(j for j in range(len(texts)) if (texts[j] or "") == (t or "")) for t in texts]
    want = {(i, first[j]) for i in range(0, len(texts), 20) for j in range(len(texts)) if similar(texts[i], texts[j])}
    assert got == want


def test_mix_reaches_its_targets(docs_of):
    rng = random.Random(9)
    source = lambda i: [None, "b", "a", "a", "a", "c"][i % 6]
    rows = [(i, "word " * rng.randrange(1, 9), source(i)) for i in range(6000)] + [(-1, None, "a"), (-2, "", "z")]
    sized = source_mixing.sized_documents(docs_of(rows)).cache()
    plan = source_mixing.mixing_plan(sized, (5, 2, 1))
    got = {r["source"]: r for r in source_mixing.with_copies(sized, plan).groupBy("source").agg(
        F.first("target").alias("target"), F.first("source_size").alias("size"), F.sum(F.col("size") * F.col("n_copies")).alias("taken"), F.max("n_copies").alias("most")
    ).collect()}
    assert all(abs(r["taken"] - r["target"]) <= 8 and r["most"] <= 3 and r["target"] <= 3 * r["size"] + 1e-6 for r in got.values())
    total = sum(r["size"] for r in got.values())
    assert abs(sum(r["target"] for r in got.values()) - total) < 1e-6 * total
    # Weights a 5, b 2, c 1, z 5, null 2; z is empty, so the others share its part.
    free = {k: r["target"] / w for (k, w) in {"a": 5, "b": 2, "c": 1, None: 2}.items() if (r := got[k])["target"] < 3 * r["size"] - 1e-6}
    assert max(free.values()) - min(free.values()) < 1e-6 * total
    assert source_mixing.mix_documents(docs_of([]), (1,)).count() == 0


def test_targets_equal_plain_resharing(spark):
    rng = random.Random(12)
    for n in (1, 2, 7, 12):
        sizes = {f"s{i:02d}": int(10 ** rng.uniform(0, 5)) for i in range(n)} | {None: 40, "zero": 0}
        names = sorted(filter(None, sizes)) + [None]
        weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(names)}
        target, open_ones, left = {}, set(names), float(sum(sizes.values()))
        while open_ones:  # sources above their limit stop at it, and the others share again
            share = left / sum(weights[s] for s in open_ones)
            above = {s for s in open_ones if share * weights[s] > 3 * sizes[s]}
            target |= {s: 3.0 * sizes[s] if s in above else share * weights[s] for s in above or open_ones}
            left -= sum(3 * sizes[s] for s in above)
            open_ones = open_ones - above if above else set()
        got = source_mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"), (5, 2, 1))
        assert {r["source"]: r["target"] for r in got.collect()} == pytest.approx(target)


def test_cuts_cost_as_little_as_any():
    rng = random.Random(11)

    def cheapest(positions, costs, size):
        best = {0: 0.0}
        for j in range(1, len(positions)):
            options = []
            for i in range(j):
                n = int(positions[j] - positions[i])
                if n <= size:
                    padding = 0 if n == size else packing.SHORT_WINDOW if n & (n - 1) == 0 else size - n
                    options.append(best[i] + min(padding, size - n))
            best[j] = min(options) + costs[j]
        return best[len(positions) - 1]

    for _ in range(40):
        positions = np.cumsum([0, *(rng.randrange(1, 9) for _ in range(25))])
        costs = np.array([rng.choice([0.0, 1.0, 3.0]) for _ in positions])
        cuts = packing.choose_cuts(positions, costs, 16).tolist()
        at = {int(p): i for i, p in enumerate(positions)}
        spent = 0.0
        for lo, hi in zip(cuts[:-1], cuts[1:]):
            n = hi - lo
            assert 0 < n <= 16
            spent += min(packing.SHORT_WINDOW if n & (n - 1) == 0 else 16 - n, 16 - n) + costs[at[hi]]
        assert abs(spent - cheapest(positions, costs, 16)) < 1e-9


def test_packed_pieces_hold_every_id(docs_of):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no tokenizer files")
    tokenizers = pytest.importorskip("tokenizers")
    plain = tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    texts = [None, "", "One. Two!\nThree  four  five", "no end " * 700, "word " * 200, "日本語。テキスト x", " lead\t\ttail \n"] * 3
    pieces = packing.pack_documents(docs_of(list(enumerate(texts))).coalesce(1), tokenizer_path("byte_bpe_50k.tiktoken"), size=64).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces.doc_id == i].sort_values("start")
        ids = np.frombuffer(b"".join(own.ids), dtype="<u4").tolist()
        assert ids == [*plain.encode(text or "", add_special_tokens=False).ids, 1]
        assert set(own.doc_tokens) == {len(ids)}
    for _, window in pieces.sort_values("offset").groupby("sequence_id"):
        assert window.offset.tolist() == [0, *np.cumsum(window.length)[:-1]] and window.length.sum() <= 64


def test_cascade_is_exact_over_its_universe(spark):
    keys = spark.range(3000).select(F.concat(F.lit("k"), F.col("id").cast("string")).alias("key"))
    listed = keys.where("key like '%7'")
    cascade = url_cascade.FilterCascade(listed, keys)
    assert cascade.filters and keys.where(cascade.holds(F.col("key"))).exceptAll(listed).count() == 0
    assert keys.where(cascade.holds(F.col("key"))).count() == 300
    assert keys.where(url_cascade.FilterCascade(listed.limit(0), keys).holds(F.col("key"))).count() == 0


@pytest.mark.parametrize("at_once", [2_000_000, 400])
def test_long_lists_are_marked_exactly(spark, monkeypatch, at_once):
    monkeypatch.setattr(url_cascade, "MAX_KEYS", at_once)  # 400: tested in three parts
    rows = spark.range(-1, 4000).select("id", F.when(F.col("id") >= 0, F.md5(F.col("id").cast("string"))).alias("key"))
    listed = rows.where("id % 4 = 1 or id < 0").select("key").unionAll(spark.createDataFrame([("absent",), ("absent",)], "key string"))
    marked = url_cascade.mark_listed(rows.unionAll(rows), F.col("key"), listed, "hit").where("hit")
    assert sorted(r["id"] for r in marked.collect()) == sorted([*range(1, 4000, 4)] * 2)


def test_longest_rule_decides(spark):
    urls = ["http://A.Example.net/en/x?q", "https://b.net/en/", "http://net", "x", None, "http://notexample.net/en/1", "http://bad.org#/en/", "http://ok.org/fr/?a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    bad = spark.createDataFrame([("bad.org",)], "key string")
    got = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_cascade.judge_urls(pages, ["net/"], ["example.net/en/", "org/fr/"], bad).collect()}
    assert got == {
        0: ("a.example.net", "/en/x", "example.net/en/", "allow"), 1: ("b.net", "/en/", "net/", "block"), 2: ("net", "", None, "allow"),
        3: ("", "", None, "allow"), 4: ("", "", None, "allow"), 5: ("notexample.net", "/en/1", "net/", "block"),
        6: ("bad.org", "", None, "block"), 7: ("ok.org", "/fr/", "org/fr/", "allow"),
    }


def test_addresses_known_for_junk_are_blocked(spark):
    clean, junk = "<p>Plain words &amp; more<script>$$$$ = '</p>'</script>.", "<p>buy### now$$$ cheap***"  # made-up pages
    rows = [
        (1, "http://a.org/x?n=1", junk), (2, "HTTPS://A.org/x#top", clean), (3, "http://a.org/y", clean), (4, "http://a.org/z", None),
        (5, None, junk), (6, "http://ok.org/fr/1", junk), (None, "http://" + "a." * 5000 + "org/", ""), (3, "http://a.org/y", clean),
    ]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("path", F.lit(1))
    args = [], ["org/fr/"], spark.createDataFrame([], "key string"), url_cascade.junk_addresses(pages)
    got = url_cascade.judge_urls(pages, *args)
    assert got.columns == ["page_id", "url", "html", "path", "host", "rule", "verdict"]
    assert sorted(r["page_id"] for r in got.where("verdict = 'block'").collect()) == [1, 2]
    assert got.count() == len(rows) and url_cascade.judge_urls(pages.limit(0), *args).count() == 0


def test_archives_return_what_was_written(spark):
    rows = [(1, "http://a/\r\nx", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b/", None), (4, "u", "WARC/1.1\r\n\r\n" * 50), (5, "v", "x" * 300_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    warc.register(spark)
    folder = f"{spark.conf.get('cohortlens.output.dir')}/archives-{uuid.uuid4().hex}"
    warc.page_records(pages).write.format("warc").mode("append").save(folder)
    found = spark.read.format("warc").load(folder)
    got = {r["record_id"]: r for r in found.collect()}
    for i, url, html in rows:
        r = got[f"urn:page:{i}"]
        assert r["payload_bytes"] == len((html or "").encode()) and r["payload_digest"] == warc.sha1_digest((html or "").encode())
        assert r["target_uri"] == (url and re.sub("[\r\n]", lambda c: f"%{ord(c[0]):02X}", url))
        assert r["payload"] == (None if i == 2 else (html or "").encode())
    assert got["urn:page:2"]["refers_to"] == "urn:page:1"
    revisits = found.where("record_type = 'revisit'")
    reader = warc.WarcReader({"path": folder})
    assert not list(reader.pushFilters([EqualTo(("record_type",), "revisit")])) and reader.wanted
    assert [r["record_id"] for r in revisits.collect()] == ["urn:page:2"]


def foreign_record(kind, block, content_type, **headers):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", *(f"WARC-{k.replace('_', '-')}: {v}" for k, v in headers.items()), f"Content-Type: {content_type}", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(lines).encode() + block + b"\r\n\r\n")


def test_archives_of_other_writers(spark, tmp_path):
    """Made-up records as crawlers write them: crawl information, DNS answers, odd and missing HTTP headers."""
    packed = gzip.compress(b"<p>small</p>")
    records = [
        foreign_record("warcinfo", b"software: made up\r\n\r\nformat: WARC\r\n", "application/warc-fields"),
        foreign_record("response", b"20220101\nexample.org. 60 IN A 192.0.2.1\n", "text/dns", Target_URI="dns:example.org"),
        foreign_record("response", b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nContent-Length: 3\r\n\r\n" + packed, "application/http; msgtype=response", Target_URI="a"),
        foreign_record("response", b"HTTP/1.1 200 OK\r\nContent-Length: many", "application/http", Target_URI="b"),
        foreign_record("revisit", b"HTTP/1.1 304 Not Modified\r\n\r\n", "application/http", Target_URI="c"),
        foreign_record("request", b"GET / HTTP/1.1\r\n\r\n", "application/http; msgtype=request", Target_URI="d"),
    ]
    (tmp_path / "other.warc.gz").write_bytes(b"".join(records))
    warc.register(spark)
    for payload in ("true", "false"):
        found = spark.read.format("warc").option("payload", payload).load(str(tmp_path)).collect()
        assert [(r.record_type, r.target_uri) for r in found] == [("warcinfo", None), ("response", "dns:example.org"), *zip(("response", "response", "revisit", "request"), "abcd")]
        assert [r.payload_bytes for r in found[1:]] == [len(b"20220101\nexample.org. 60 IN A 192.0.2.1\n"), len(packed), 0, None, 0]
        assert [r.payload for r in found[2:4]] == ([packed, b""] if payload == "true" else [None, None])
    whole = b"".join(records[:3])
    (tmp_path / "other.warc.gz").write_bytes(whole[:-30])
    with pytest.raises(Exception, match="ends inside a record"):
        spark.read.format("warc").load(str(tmp_path)).collect()
