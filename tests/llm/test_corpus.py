"""The corpus operators against brute-force versions on small made-up tables, odd rows included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tempfile
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from leadtime.llm import (
    common,
    line_windows,
    mixing,
    packing,
    private_data,
    quality,
    queries,
    simhash,
    syncmers,
    token_counts,
    toxicity,
    url_filter,
)

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, row string, doc string"


def _texts() -> list[str | None]:
    """Made-up texts: random prose, copies, null, empty, white space only, symbols, one long text."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 7))) for _ in range(300)]
    prose = ["\n".join(" ".join(rng.choices(vocabulary, k=12)) for _ in range(rng.randint(1, 9))) for _ in range(40)]
    long = " ".join(rng.choices(vocabulary, k=30_000))
    return [*prose, prose[0], prose[0], prose[1] + " x", None, "", " \t\n ", "a", "a  b\n\n c ", "日本語の文章です", "#" * 50,
            "<|endoftext|> x <|startoftext|>", long]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    return _texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Documents with repeated rows, a null id, null sources and columns named like internal ones."""
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 5}", 0, "r", "d") for i, t in enumerate(texts)]
    return common.stored(spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None, None, None)], SCHEMA), "docs")


def _by_id(df, texts) -> dict:
    found = df.collect()
    assert len(found) == len(texts) + 2
    return {r["doc_id"]: r for r in found}


def test_packing_keeps_every_token_once(docs, texts):
    tokenizer = Tokenizer.from_file(BYTES)
    pieces = packing.packed(docs.where("doc_id <> 3"), BYTES, 64).collect()
    ids: dict[int, list[int]] = {}
    for p in sorted(pieces, key=lambda p: (p["doc_id"], p["start"])):
        own = ids.setdefault(p["doc_id"], [])
        assert p["start"] == len(own)
        own += np.frombuffer(p["ids"], "<u4").tolist()
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts) if i != 3}
    assert ids == expected
    used = Counter()
    for p in sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])):
        assert p["offset"] == used[p["sequence_id"]]
        used[p["sequence_id"]] += p["length"]
    assert max(used.values()) <= 64


def test_curve_steps_to_neighbouring_cells(monkeypatch):
    monkeypatch.setattr(packing, "BITS", 3)
    cells = np.array(np.meshgrid(*[range(8)] * 3)).reshape(3, -1).T
    along = cells[np.argsort(packing.hilbert_key(cells))]
    assert (np.abs(np.diff(along, axis=0)).sum(axis=1) == 1).all()


# Made-up identifiers, plain and disguised.
@pytest.mark.parametrize(("text", "plain", "every"), [
    ("a@b.c@d.e f@g", ["a@b.c"], ["a@b.c"]),
    ("ips 1.2.3.4.5 and 256.1.1.1", ["1.2.3.4"], ["1.2.3.4"]),
    ("4111 1111 1111 1111 but 4111 1111 1111 1112", ["4111 1111 1111 1111"], ["4111 1111 1111 1111"]),
    ("é +1 (555) 010-2030.", ["+1 (555) 010-2030"], ["+1 (555) 010-2030"]),
    ("bob [at] example [dot] org", [], ["bob [at] example [dot] org"]),
    ("ann.7 at mail.example.com", [], ["ann.7 at mail.example.com"]),
    ("jоhn@example.com", ["hn@example.com"], ["jоhn@example.com", "hn@example.com"]),
    ("ann [dot] lee@example.com", ["lee@example.com"], ["ann [dot] lee@example.com", "lee@example.com"]),
    ("ann@example.com [dot] au, bob@example.com", ["ann@example.com", "bob@example.com"],
     ["ann@example.com", "ann@example.com [dot] au", "bob@example.com"]),
    ("plus one five five five zero one zero two", [], ["plus one five five five zero one zero two"]),
    ("four, one, one, one, " + "one, " * 11 + "one", [], ["four, one, one, one, " + "one, " * 11 + "one"]),
    ("host 10.0.0.one, then", [], ["10.0.0.one"]),
    ("we met at noon dot", [], []),
])
def test_private_data(text, plain, every):
    spans = private_data.find_all(text)
    assert [[text[s:e] for _, s, e in found] for found in spans] == [plain, every]


def test_private_data_of_a_table(docs, texts):
    found = _by_id(private_data.private_spans(docs), texts)
    assert all(r["written"] == [] and r["spans"] == [] for r in found.values())


def test_repeated_line_windows_go(spark):
    # The made-up passage b-c-d-e occurs in the first text; short texts stay.
    rows = [(1, "a\nb\nc\nd\ne"), (2, "x\nb\nc\nd\ne\ny"), (3, "b\nc"), (4, None), (5, "q\nq\nq\nq"), (6, "a\nb\nc\nd\ne"), (6, "a\nb\nc\nd\ne")]
    found = line_windows.without_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert Counter((r["doc_id"], r["text"]) for r in found) == Counter(
        {(1, rows[0][1]): 1, (2, "x\ny"): 1, (3, "b\nc"): 1, (4, None): 1, (5, "q"): 1, (6, ""): 2})


def test_repeated_long_lines_go(spark):
    # Made-up lines of numbered words; the second text repeats a long line, the third its beginning, the fourth two lines.
    long, other = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    start = " ".join(long.split()[:48])
    two = " ".join(f"c{i}" for i in range(20)) + "\n" + " ".join(f"d{i}" for i in range(20))
    rows = [(1, f"{long}\n{two}"), (2, long), (3, f"top\n{start} {other}\n\nend"), (4, f"{two}\nnew"), (5, " ".join(long.split()[:32]))]
    found = line_windows.without_repeats(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert {r["doc_id"]: (r["text"], r["n_lines"], r["n_removed"]) for r in found} == {
        1: (rows[0][1], 3, 0), 2: ("", 1, 1), 3: (f"top\n{other}\n\nend", 4, 0), 4: ("new", 3, 2), 5: (rows[4][1], 1, 0)}


def test_repeated_windows_equal_a_plain_search(spark):
    """Three lines with words in a row that occurred before go, with the blank lines behind each."""
    rng = random.Random(12)
    made_up = [(rng.randint(0, 60), "\n".join(rng.choices(["a", "b ", " b", "c d", "", " ", "e"], [3, 1, 1, 3, 2, 1, 2], k=rng.randint(0, 9)))) for _ in range(150)]
    made_up += [(70, "first\n\nIntroduction\n\nx"), (71, "second\n\nIntroduction\n\ny")]
    rows = [(i, t, n) for n, (i, t) in enumerate(sorted(made_up))]
    found = line_windows.without_repeats(spark.createDataFrame(rows, "doc_id int, text string, n int").coalesce(1)).collect()
    seen: set = set()
    expected = {}
    for _, text, n in rows:
        lines = text.split("\n")
        worded = [i for i, line in enumerate(lines) if line.strip()]
        gone: set[int] = set()
        for p in range(len(worded) - 2):
            window = tuple(lines[i].strip() for i in worded[p : p + 3])
            if window in seen:
                gone |= set(range(worded[p], (worded + [len(lines)])[p + 3]))
            seen.add(window)
        expected[n] = ("\n".join(line for i, line in enumerate(lines) if i not in gone), len(gone))
    assert {r["n"]: (r["text"], r["n_removed"]) for r in found} == expected
    assert expected[len(rows) - 1][1] == 0


def test_toxicity_without_anything_to_learn(spark):
    # Made-up labels: none, of one kind only, and without bearing on the texts.
    docs = spark.createDataFrame([(i, "same words") for i in range(40)] + [(None, None)], "doc_id long, text string")
    for labels in ([], [(i, 1) for i in range(40)], [(i, i // 2 % 2) for i in range(40)], [(None, 1), (3, None)]):
        for some in (docs, docs.where("false")):
            model = toxicity.fitted(some, spark.createDataFrame(labels, "doc_id long, toxic int"))
            found = toxicity.toxicity_scores(some, model)
            assert {(r["score"], r["predicted"]) for r in found.collect()} <= {(0.0, 0)}
            assert found.count() == some.count()


def test_toxicity_finds_held_out_texts(spark):
    # Made-up texts; the word "zorg" stands for an insult.
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices("abcdefgh", k=20) + ["zorg"] * (i % 4 == 0)), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    odd = spark.createDataFrame([(None, None), (-1, "")], "doc_id long, text string")
    model = toxicity.fitted(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    found = {r["doc_id"]: r for r in toxicity.toxicity_scores(table.select("doc_id", "text").union(odd), model).collect()}
    assert len(found) == 402
    assert all(found[i]["predicted"] == label for i, _, label in rows)
    assert found[-1]["predicted"] == found[None]["predicted"] == 0


def test_simhash_groups(docs, texts):
    found = _by_id(simhash.near_duplicates(docs.withColumn("doc_id", F.coalesce("doc_id", F.lit(1000)))), texts)

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        runs = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    codes = {i: fingerprint(t) for i, t in [*enumerate(texts), (1000, "no id here")]}
    assert {i: r["fingerprint"] % 2**64 for i, r in found.items()} == codes
    groups = {i: i for i in codes}
    for _ in codes:
        groups = {i: min(groups[j] for j in codes if (codes[i] ^ codes[j]).bit_count() <= 4) for i in codes}
    assert {i: r["component_id"] for i, r in found.items()} == groups


def test_gray_index_finds_every_link(spark):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 60, dtype=np.uint64)
    codes = np.unique(np.concatenate([centres, *(c ^ (np.uint64(1) << rng.integers(0, 64, 30, dtype=np.uint64)) for c in centres),
                                      centres[0] ^ np.arange(600, dtype=np.uint64)]))
    root = np.arange(len(codes))
    a, b = np.nonzero(np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4)
    simhash.hook(root, a, b)
    table = spark.createDataFrame([(int(c),) for c in codes.view(np.int64)], "fingerprint long")
    for part in (simhash.KEY_PART, 50):  # also with keys split into parts
        groups = {r["node"]: r["component"] for r in common.connected_components(simhash.links(table, 4, part)).collect()}
        found = [groups.get(int(c), int(c)) for c in codes.view(np.int64)]
        assert len(set(zip(found, root.tolist(), strict=True))) == len(set(found)) == len(set(root.tolist()))


def test_token_counts(docs, texts):
    found = _by_id(token_counts.token_counts(docs, WORDS), texts)
    tokenizer = Tokenizer.from_file(WORDS)
    for i, t in enumerate(texts):
        n = len(tokenizer.encode(t or "", add_special_tokens=False).ids)
        assert tuple(found[i])[1:] == (len((t or "").encode()), n, n > 2048)


def test_quality_ledger(docs, texts):
    rows = quality.ledger(docs)
    found = _by_id(rows, texts)
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[j : j + 5]) for j in range(len(words) - 4)]
        count = Counter(windows)
        covered = {j + k for j, w in enumerate(windows) if count[w] > 1 for k in range(5)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(covered))
    cost = {r["rule"]: (r["n_failed"], r["n_only"]) for r in quality.ablation(rows, "v1").collect()}
    failed = [r["failed"] & quality.mask("v1") for r in rows.collect()]
    assert cost == {r: (sum(f >> b & 1 for f in failed), failed.count(1 << b))
                    for b, r in enumerate(quality.RULES) if r in quality.POLICIES["v1"]}


def test_url_verdicts(spark):
    urls = ["http://A.Example.net/en/1?q", "x.net/en/", None, "https://t.net#f", "http://example.com/de/x", "http://a.org/fr/",
            "http://best-casino.example.org/en/1", "http://www.gardening.example.org/en/1"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    found = [tuple(r) for r in url_filter.url_verdicts(pages, url_filter.starter_urls(spark)).orderBy("page_id").drop("page_id", "score").collect()]
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert [f[:3] for f in found[1:3]] == [("", "", None)] * 2
    assert found[3] == ("t.net", "", None, found[3][3])
    assert [f[2:] for f in found[4:]] == [("example.com/de/", "block"), ("org/fr/", "allow"), (None, "block"), (None, "allow")]


# Hosts of real kinds of sites, none of whose whole words are in the starter table.
UNSEEN = {
    "block": "porn-tube livesex xxxvideos pokerstars casinoroyale megajackpot malware-download phishing-login buy-cialis-online onlinepharmacy "
             "quickloans crackedgames trojanhorse bestescorts adultfriend eroticstories gamblers bannerads clicktracker steroidshop",
    "allow": "linkedin github stackoverflow wikipedia guardian cambridge mathworld arxiv nature reuters openstreetmap allrecipes britannica "
             "unesco redcross greenpeace debian postgresql weatherbug trainline",
}


# A second list, drawn up after the starter table was finished and never used to change it.
LATER = {
    "block": "redtube xhamster bet365 888poker partypoker slotmania vegaswinner sexchat nudegallery bigloans cashadvance pillstore dietpills "
             "keygens warezworld torrentz spambot freecracks popads freeporn",
    "allow": "bbc nytimes nasa mozilla khanacademy imdb goodreads tripadvisor booking ikea lego spotify duolingo coursera archlinux rust-lang "
             "wikimedia gutenberg webmd metoffice",
}


@pytest.mark.parametrize(("known", "least"), [(UNSEEN, 0.9), (LATER, 0.8)])
def test_url_model_on_unseen_hosts(spark, known, least):
    rows = [(f"https://www.{host}.com/", verdict) for verdict, hosts in known.items() for host in hosts.split()]
    pages = spark.createDataFrame([*rows, ("https://a.com/" + "long/" * 200_000, "allow")], "url string, page_id string")
    found = url_filter.url_verdicts(pages, url_filter.starter_urls(spark)).collect()
    assert len(found) == len(rows) + 1
    right = {v: sum(r["verdict"] == v for r in found if r["page_id"] == v) / 20 for v in known}
    assert right["block"] >= least and right["allow"] >= least


def test_mix_meets_its_targets(docs):
    keyed = docs.withColumn("row", F.monotonically_increasing_id())
    mix, sizes = mixing.mixed(keyed, block=16)
    taken = {r["row"]: r["n"] for r in mix.groupBy("row").agg(F.sum("words").alias("n")).collect()}
    by_source: dict = {}
    for r in sizes.collect():
        n = taken.get(r["row"], 0)
        assert n <= 2 * r["size"]
        total = by_source.setdefault(r["source"], [r["target"], r["source_size"], 0])
        total[2] += n
    assert all(abs(target - n) <= 1 and target <= 2 * size for target, size, n in by_source.values())
    assert sum(t for t, _, _ in by_source.values()) == pytest.approx(1.5 * sum(s for _, s, _ in by_source.values()))


def test_mix_returns_every_row(spark, docs, scratch):
    docs.select("doc_id", "text", "lang", "source", "n_chars").write.parquet(os.path.join(scratch, "documents.parquet"))
    found = queries.source_mix(spark, scratch).collect()
    assert Counter(r["doc_id"] for r in found) == Counter(r["doc_id"] for r in docs.collect())
    assert all(r["taken"] <= 2 * r["size"] for r in found)


def _anchors(text: str) -> list[tuple[int, tuple[str, ...]]]:
    """Places and tokens of a text's closed syncmers, by the definition; for texts of short ASCII words."""
    tokens = text.split()
    hashes = [xxhash.xxh64_intdigest(t, 42) for t in tokens]
    hashes = [h - 2**64 if h >= 2**63 else h for h in hashes]
    runs = [(i, hashes[i : i + 5]) for i in range(len(tokens) - 4)]
    found = [(i, tuple(tokens[i : i + 5])) for i, run in runs if min(run) in (run[0], run[-1])]
    return found or ([(0, tuple(tokens))] if tokens else [])


def test_syncmers(spark, docs, texts):
    found = _by_id(syncmers.fingerprinted(docs), texts)
    assert found[0]["fingerprint"] == found[40]["fingerprint"] != found[1]["fingerprint"]
    assert found[43]["fingerprint"] == found[44]["fingerprint"] == []
    ids = sorted({i for i in found if i is not None}, reverse=True)
    once = docs.where("doc_id is not null").dropDuplicates(["doc_id"]).select("doc_id")
    for parts in (1, 4):
        pairs = {r["doc_id"]: r["next_doc_id"] for r in syncmers.with_next(once, ["doc_id"], parts).collect()}
        assert pairs == dict(zip(ids, ids[1:] + ids[:1], strict=True))


def test_syncmers_equal_their_definition(spark):
    rng = random.Random(6)
    made_up = [" ".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=n)) for n in [*range(12), *[60] * 30, 4000]]
    rows = [(i, a, rng.choice([b, a[: len(a) // 2] + b[len(b) // 2 :]])) for i, (a, b) in enumerate(zip(made_up, made_up[1:] + made_up[:1], strict=True))]
    table = spark.createDataFrame(rows, "i int, a string, b string").withColumns(
        {"x": syncmers.fingerprint(F.col("a")), "y": syncmers.fingerprint(F.col("b"))})
    found = table.withColumns({"alike": syncmers.likeness(F.col("x"), F.col("y")), "at": syncmers.shared_places(F.col("x"), F.col("y"))})
    names: dict[int, tuple] = {}
    for r in found.collect():
        expected = _anchors(r["a"])
        assert np.cumsum([x >> 32 for x in r["x"]]).tolist() == [i for i, _ in expected]
        for x, (_, tokens) in zip(r["x"], expected, strict=True):
            assert names.setdefault(x % 2**32, tokens) == tokens
        places = []
        for text in (r["a"], r["b"]):
            runs = _anchors(text)
            pairs = {(p, q, j - i): None for (i, p), (j, q) in zip(runs, runs[1:], strict=False)}
            places.append((runs, set(pairs) if len(runs) != 1 else {runs[0]}))
        (runs, first), (_, second) = places
        total = len(first) + len(second)
        assert r["alike"] == pytest.approx(2 * len(first & second) / total if total and r["a"] != r["b"] else float(r["a"] == r["b"] or not total))
        assert r["at"] == [i for (i, p), (j, q) in zip(runs, runs[1:], strict=False) if (p, q, j - i) in second]


def test_a_short_passage_links_very_long_texts(spark):
    # Made-up words; the same 50 stand in two texts of 100,000 others.
    a, b, passage = ([f"{c}{i * 7919 % n}" for i in range(n)] for c, n in (("a", 100_000), ("b", 100_000), ("p", 50)))
    rows = [(" ".join(a[:70_000] + passage + a[70_000:]), " ".join(b[:20] + passage + b[20:]), " ".join(b))]
    x, y, z = (syncmers.fingerprint(F.col(c)).alias(k) for c, k in zip("abc", "xyz", strict=True))
    marks = spark.createDataFrame(rows, "a string, b string, c string").select(x, y, z)
    found = marks.select(syncmers.shared_places(F.col("x"), F.col("y")), syncmers.likeness(F.col("x"), F.col("y")),
                         syncmers.likeness(F.col("x"), F.col("z"))).first()
    assert len(found[0]) >= 8 and all(70_000 <= i < 70_050 for i in found[0])
    assert found[1] > 0 == found[2]


def test_edited_copies(spark, scratch):
    # Made-up texts; the null one counts as empty, and the text after the smallest id is that of the largest.
    words = [f"w{i}" for i in range(90)]
    rows = [(1, " ".join(words)), (5, None), (7, "é" * 10), (9, " ".join(w.upper() for w in words))]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(os.path.join(scratch, "documents.parquet"))
    found = {r["doc_id"]: r for r in queries.edit_fingerprints(spark, scratch).collect()}
    for (i, text), (_, following) in zip(rows, rows[-1:] + rows[:-1], strict=True):
        text, following, r = text or "", following or "", found[i]
        cut = len(text) // 3
        edited = text[: len(text) - cut] + following[:cut]
        assert (r["n_chars"], r["edited_sha256"]) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (r["fingerprint"] == r["edited_fingerprint"]) == (text == edited)
        assert 0 <= r["near_next"] <= 1 and 0 <= r["near_edited"] <= 1
    assert found[1]["near_edited"] > 0.5 > found[1]["near_next"]


def test_short_texts_have_own_fingerprints(spark):
    # Made-up texts of three tokens; in some, the middle one has the smallest hash.
    rows = [(i, f"a{i} b{i} c{i}") for i in range(30)]
    found = syncmers.fingerprinted(spark.createDataFrame(rows, "doc_id int, text string")).collect()
    assert len({tuple(r["fingerprint"]) for r in found} - {()}) == 30


def test_tables_without_rows(spark, docs):
    none = docs.where("false")
    assert url_filter.url_verdicts(spark.createDataFrame([], "page_id int, url string"), url_filter.starter_urls(spark)).count() == 0
    for df in (packing.packed(none, BYTES), private_data.private_spans(none), line_windows.without_repeats(none),
               simhash.near_duplicates(none), token_counts.token_counts(none, WORDS), quality.ledger(none),
               mixing.mixed(none)[0], syncmers.with_next(syncmers.fingerprinted(none), ["text"], 4)):
        assert df.count() == 0


@pytest.fixture
def corpus(docs, scratch) -> str:
    """A folder with the documents and made-up labels; every fourth text says "zorg", which stands for an insult."""
    insulted = F.when(F.col("doc_id") % 4 == 0, F.concat("text", F.lit(" zorg"))).otherwise(F.col("text"))
    docs.withColumn("text", insulted).write.parquet(os.path.join(scratch, "documents.parquet"))
    docs.select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic")).write.parquet(os.path.join(scratch, "labels.parquet"))
    return scratch


def test_pipeline_stages_keep_clean_documents(spark, corpus):
    kept = spark.read.parquet(os.path.join(corpus, "documents.parquet"))
    columns, n = kept.columns, kept.count()
    for name, stage in corpus_pipeline.STAGES[:4]:
        kept = common.stored(stage(spark, kept, corpus), name.replace(" ", "-"))
        assert kept.columns == columns
        if name == "toxicity":
            assert n * 0.6 < kept.count() < n
    assert kept.where("text is not null").count() > 20
    assert corpus_pipeline.pack(spark, kept, corpus).count() > 0


def test_pipeline_runs(spark, corpus, docs):
    assert corpus_pipeline.run(spark, corpus).count() > 20
    none = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    docs.where("false").write.parquet(os.path.join(none, "documents.parquet"))
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(os.path.join(none, "labels.parquet"))
    assert corpus_pipeline.run(spark, none).count() == 0
