"""Corpus operators against brute force, round trips and held-out labels.  All texts and vectors are made up here."""

import math
import re
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import bpe, minhash, mixing, quality, suffix_tree, token_files, toxicity, vector_dedup, vector_search
from ledgerline.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, source string"


def made_up_texts(n, seed=0):
    draw = np.random.default_rng(seed)
    names = [f"{a}{b}" for a in ("ba", "ko", "li", "mu", "té") for b in ("ra", "so", "ti", "nö", "xx")]
    return [" ".join(draw.choice(names, draw.integers(4, 60))) for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up_texts(40)
    near = [t + " one more" for t in texts[:4] for _ in range(2)]
    rows = [(i, t, f"s{i % 3}") for i, t in enumerate([*texts, *near, None, "", " \n", "two words", "TWO words", "x" * 20_000])]
    return spark.createDataFrame([*rows, (None, "no id at all here", None), rows[5]], DOCS).repartition(3)


def test_mixing_meets_targets_and_repeats_itself(docs):
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == docs.count()
    assert [*map(sorted, [[str(r) for r in rows]])] == [sorted(str(r) for r in mixing.mix_sources(docs).collect())]
    by = {}
    for r in mixing.mix_sources(docs.distinct()).collect():  # rows that repeat an id share their fate, so they can't be split
        assert r.size == len(WORD.findall(r.text or "")) and 0 <= r.copies <= 2
        size, taken, _ = by.get(r.source, (0, 0, 0))
        by[r.source] = size + r.size, taken + r.size * r.copies, r.target
    assert sum(t for *_, t in by.values()) == pytest.approx(1.5 * sum(s for s, *_ in by.values()))
    for _, taken, target in by.values():
        assert abs(taken - target) <= 10


@pytest.mark.parametrize("operator", [mixing.mix_sources, minhash.near_duplicates])
def test_empty_table(spark, operator):
    assert operator(spark.createDataFrame([], DOCS)).collect() == []


def test_near_duplicates_equal_brute_force(docs):
    rows = [r for r in docs.collect() if r.doc_id is not None]
    sets = {}
    for r in rows:
        words = WORD.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(words[i:i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = minhash.near_duplicates(docs, percent=85, span=3).collect()
    assert {r.doc_id: r.component_id for r in found if r.doc_id is not None} == root
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found if r.doc_id is not None)


def test_near_duplicates_without_or_with_repeated_ids(spark):
    """One row of each group of near copies is kept, whatever the ids; rows equal in id and text are one."""
    texts = made_up_texts(8, seed=6)
    long = [" ".join([t, *(f"{i}w{k}" for k in range(60))]) for i, t in enumerate(texts)]
    ids = [(None, None, None), (None, None, 3), (7, 7, 7), (7, 7, None), (None, None, None), (9, 8, None), (7, 1, 7), (None, 7, 7)]
    rows = [(doc_id, text + end, f"g{i}") for i, (text, three) in enumerate(zip(long, ids)) for doc_id, end in zip(three, ("", " more", " again"))]
    docs = spark.createDataFrame([*rows, rows[0], rows[6]], DOCS).repartition(3)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted(r.source for r in kept) == [f"g{i}" for i in range(8)]
    want = {i: min((x for x in three if x is not None), default=None) for i, three in enumerate(ids)}
    assert {r.source: r.doc_id for r in kept} == {f"g{i}": x for i, x in want.items()}
    found = Counter((r.doc_id, r.component_id) for r in minhash.near_duplicates(docs).collect())
    assert found == Counter((x, want[i]) for i, three in enumerate(ids) for x in three) + Counter([(None, want[0]), (7, want[2])])


def test_duplicate_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    base = draw.normal(size=(60, 16))
    close = np.repeat(base[:6], 5, axis=0) + draw.normal(size=(30, 16)) * 0.04
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(np.concatenate([base, close, base[:3]]))]
    odd = [(200, None, 1), (201, [0.0] * 16, 1), (202, [math.nan] * 16, 1), (203, [None] + [1.0] * 15, 1), (204, base[0].tolist(), None)]
    found = {r.vec_id: r for r in vector_dedup.duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")).collect()}
    unit = {i: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) for i, v, _ in rows}
    links = {i: {j for j in unit if j != i and i % 2 == j % 2 and unit[i] @ unit[j] >= 0.98} for i in unit}
    assert any(links.values())
    assert {i: found[i].n_links for i in unit} == {i: len(x) for i, x in links.items()}
    assert all(found[i].component_id <= min(links[i], default=i) for i in unit)
    assert all(found[i].n_links == 0 and found[i].kept for i, *_ in odd)


def test_top_inner_products_equal_brute_force(spark):
    points = np.random.default_rng(2).integers(-9, 9, (300, 6))  # many ties
    vectors = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, vector array<long>")
    found = vector_search.top_inner_products(vectors, vectors.filter("vec_id % 50 = 0"), shard_rows=100, query_rows=4).collect()
    want = [(q, rank + 1, i, s) for q in range(0, 300, 50)
            for rank, (s, i) in enumerate(sorted(((int(points[i] @ points[q]), i) for i in range(300) if i != q), key=lambda x: (-x[0], x[1]))[:5])]
    assert sorted(map(tuple, found)) == want


def test_search_leaves_out_rows_without_id_or_vector(spark):
    rows = [(1, [1, 2]), (2, [3, 4]), (None, [9, 9]), (3, None), (4, [5])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    assert sorted(map(tuple, vector_search.top_inner_products(vectors, vectors).collect())) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert vector_search.top_inner_products(vectors.filter("false"), vectors).collect() == []


def test_trie_encodes_like_the_library():
    from tokenizers import Tokenizer

    content = bpe.tokenizer_file()
    library = Tokenizer.from_str(content)
    texts = [*made_up_texts(30), "", None, "it's 12３ ½ 中文 🎉🎉 ΑΣ É é", "a<|endoftext|>b", "a" * 300, "''s x's'll", "ab\x1cc \x85  z"]
    encoder = bpe.TextEncoder(bpe.TrieTokenizer(content))
    rows = [ids[a:b] for ids, ends in encoder(pa.array(texts)) for a, b in zip(ends[:-1], ends[1:])]
    want = [library.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [r.tolist() for r in rows] == want
    assert [bpe.TextDecoder(encoder.tokenizer)(r).decode() for r in rows] == [library.decode(w, skip_special_tokens=False) for w in want]


def test_known_pieces_take_little_memory():
    encoder = bpe.TextEncoder(bpe.LibraryTokenizer(bpe.tokenizer_file()))
    letters = "bcdfghjklmnprstvwz"
    words = pa.array([a + "a" + b + "o" + c + "i" + d for a in letters for b in letters for c in letters for d in letters[:4]])  # made up for the test
    first = [ids.tolist() for ids, _ in encoder(words[:100])]
    tracemalloc.start()
    for _ in encoder(words):
        pass
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 100 * len(words)
    assert [ids.tolist() for ids, _ in encoder(words[:100])] == first


def test_token_files_round_trip(spark, docs):
    folder, content = scratch_path(spark, "test-tokens"), bpe.tokenizer_file()
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark.conf.set(size, 10)  # files are closed between batches
    try:
        files = token_files.write_token_files(docs, folder, content, end_id=2, file_bytes=500)
    finally:
        spark.conf.unset(size)
    read = token_files.read_token_files(files, folder)
    assert read.rdd.getNumPartitions() == files.count() > 1  # one task a file
    rows = sorted(read.collect(), key=lambda r: r.start)
    encoder = bpe.TextEncoder(bpe.LibraryTokenizer(content))
    ids = Counter((r.doc_id, np.append(next(encoder(pa.array([r.text], pa.string())))[0], 2).astype("<u4").tobytes()) for r in docs.collect())
    assert Counter((r.doc_id, bytes(r.ids)) for r in rows) == ids
    assert [r.start for r in rows] == np.cumsum([0, *(r.n_tokens for r in rows)])[:-1].tolist()
    assert [r.doc_id for r in rows] == sorted((r.doc_id for r in rows), key=lambda i: -1 if i is None else i)


def test_token_files_of_an_empty_table(spark, docs):
    folder = scratch_path(spark, "test-no-tokens")
    files = token_files.write_token_files(docs.filter("false"), folder, bpe.tokenizer_file(), end_id=2)
    assert token_files.read_token_files(files, folder).collect() == []


def test_word_frequencies_of_text_probabilities(spark, docs):
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, "4")  # many chunks, several to a batch
    trained = F.col("doc_id") % 5 != 0
    tokens = {(r.doc_id, r.text): [*WORD.findall((r.text or "").lower()), None] for r in docs.collect()}
    rows = docs.collect()
    seen = Counter(w for r in rows if r.doc_id is not None and r.doc_id % 5 for w in tokens[r.doc_id, r.text])
    total = sum(seen.values())
    want = sorted((str(r.doc_id), len(t := tokens[r.doc_id, r.text]), sum(seen[w] > 0 for w in t), total,
                   round(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t), 4)) for r in rows)
    try:
        found = suffix_tree.score_texts(docs, trained).collect()
    finally:
        spark.conf.set(size, before)
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in found) == want
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)


def test_text_probabilities_use_word_order(spark):
    draw = np.random.default_rng(3)
    follows = {f"w{i}": [f"w{(i * 7 + k) % 50}" for k in (1, 2, 3)] for i in range(50)}  # each made-up word has three followers
    texts = []
    for _ in range(400):
        words = ["w0"]
        while len(words) < 60:
            words.append(str(draw.choice(follows[words[-1]])))
        texts.append(" ".join(words))
    shuffled = [" ".join(draw.permutation(t.split())) for t in texts[:50]]
    rows = spark.createDataFrame([*enumerate(texts), *enumerate(shuffled, 1000)], "doc_id long, text string")
    held_out = [r for r in suffix_tree.score_texts(rows, F.col("doc_id").between(50, 999)).collect() if not r.trained]
    ordered, mixed = ([r for r in held_out if (r.doc_id < 1000) == side] for side in (True, False))
    assert sum(r.score for r in ordered) > 0.5 * sum(r.base_score for r in ordered)
    assert sum(r.score for r in mixed) < sum(r.score for r in ordered)
    assert suffix_tree.score_texts(rows.limit(0), F.lit(True)).count() == 0


def test_text_probabilities_keep_rare_runs_in_any_corpus(spark):
    """Runs that occur twice count in full, also where they are a tiny share of the corpus."""
    texts = [t.split() for t in made_up_texts(60, seed=4)] + [["rare", "pair", "here"]] * 2 + [[]]
    learned, counts = [["<", *t, ">"] for t in texts], Counter()
    for t in learned:
        counts.update(tuple(t[i:i + k]) for k in (1, 2, 3) for i in range(len(t) - k + 1))
    total = sum(n for r, n in counts.items() if len(r) == 1 and r != ("<",))
    unit = 1 / (total + sum(len(r) == 1 for r in counts))  # the start stands for the unseen word
    after = {}
    for run, n in counts.items():
        if len(run) > 1 and n > 1:
            after.setdefault(run[:-1], {})[run[-1]] = n

    def chance(context, word):
        if not context:
            return (counts[word,] + 1) * unit
        short, listed = chance(context[1:], word), after.get(context, {})
        whole, kinds, others = counts[context], len(listed), counts[context] - sum(listed.values())
        shares = {w: chance(context[1:], w) for w in listed}
        gain = sum(n * math.log(n / whole / shares[w]) for w, n in listed.items())
        gain += others * math.log(max(others, 1) / whole / max(1 - sum(shares.values()), 1e-12)) if others else 0
        if not listed or gain < math.log(total) * kinds:
            return short
        return listed.get(word, 0) / (whole + kinds) + (others + kinds) / (whole + kinds) * short

    asked = [*learned, ["<", "pair", "here", "unseen", "rare", "pair", ">"]]
    want = [sum(math.log10(chance(tuple(t[max(i - 2, 0):i]), t[i])) for i in range(1, len(t))) for t in asked]
    rows = spark.createDataFrame([(i, " ".join(t[1:-1])) for i, t in enumerate(asked)], "doc_id long, text string")
    for share in (0.01, 1e-6):
        found = {r.doc_id: r for r in suffix_tree.score_texts(rows, F.col("doc_id") < len(learned), share).collect()}
        assert [found[i].score for i in range(len(asked))] == pytest.approx(want)
    assert found[60].score > found[60].base_score + 3


def test_only_runs_that_may_repeat_are_counted(spark):
    batch = pa.RecordBatch.from_pydict({"text": ["a b c", "a b d"]})
    (_, word, row), = suffix_tree._pieces(iter([batch]))
    pairs, n = np.unique(suffix_tree._joined(*suffix_tree._longer(word, row)[:2]), return_counts=True)
    repeated = suffix_tree._marks(spark.createDataFrame([(int(k),) for k in pairs[n > 1].view(np.int64)], "key long"))
    counted, = suffix_tree._count_longer(3, repeated, None)(iter([batch]))
    assert counted.column("n").to_pylist() == [2]  # the start, a and b


def test_long_contexts_are_searched_only_in_texts_that_may_hold_them(spark, monkeypatch):
    """A made-up word is repeated up to nine times, so how often it was seen tells whether a text ends."""
    texts = [" ".join(["again"] * (i % 9 + 1)) for i in range(5400)] + made_up_texts(60, seed=4)
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(2)
    searched, repeated_runs = {}, suffix_tree._repeated_runs

    def counted(learned, length, *shorter):
        searched[length] = learned.count()
        return repeated_runs(learned, length, *shorter)

    def scores():
        return {r.doc_id: r.score for r in suffix_tree.score_texts(rows, F.col("doc_id") % 7 != 2).collect()}

    monkeypatch.setattr(suffix_tree, "_repeated_runs", counted)
    found = scores()
    assert max(searched) >= 6 and 0 < searched[6] < searched[5] == searched[2]
    monkeypatch.setattr(suffix_tree, "_with_contexts", lambda length, held: lambda batches: batches)
    assert found == pytest.approx(scores())
    assert searched[6] == searched[2]


def test_crowded_bitmaps_do_not_change_text_probabilities(spark, monkeypatch):
    texts = made_up_texts(60, seed=4)
    rows = spark.createDataFrame([*enumerate(texts + texts[:20])], "doc_id long, text string")
    found = []
    for bits in (1 << 30, 1 << 15):
        monkeypatch.setattr(suffix_tree, "_MOST_BITS", bits)
        found.append({r.doc_id: r.score for r in suffix_tree.score_texts(rows, F.col("doc_id") % 5 != 0, 0.01).collect()})
    assert found[0] == pytest.approx(found[1])


def test_near_words_share_a_window_of_the_toxicity_network():
    sizes = [0, 5, 64, 65, 200, 331]
    at, first = toxicity._windows(np.cumsum([0, *sizes]))
    for i, (size, begin) in enumerate(zip(sizes, np.cumsum([0, *sizes]))):
        windows = [set(w.tolist()) for w in at[:, first[i]:first[i + 1]].T]
        assert all(any({a, min(a + 32, begin + size - 1)} <= w for w in windows) for a in range(begin, begin + size))


def test_classifiers_on_held_out_texts():
    good = made_up_texts(240)
    poor = [" ".join(w.upper() + "!!" for w in t.split()) for t in good]
    labels = np.tile([1.0, 0.0], 120)
    texts = pa.array([g if y else p for g, p, y in zip(good, poor, labels)], pa.large_string())
    weights = quality.train_ftrl(texts[:160], labels[:160])
    margin = quality._margins(texts[160:], weights[:-1], float(weights[-1]))
    assert ((margin > 0) == labels[160:]).mean() > 0.95

    insults = ["grumfol", "zanktos"]  # invented insults
    toxic = pa.array([t + f" {insults[i % 2]} " * 2 + t if y else t + " " + t for i, (t, y) in enumerate(zip(good, np.repeat([1, 0], 120)))], pa.large_string())
    labels = np.repeat([1.0, 0.0], 120)
    train = np.arange(240) % 3 != 0
    model = toxicity.train_network(toxic.filter(pa.array(train)), labels[train])
    score = toxicity.score_texts(toxic.filter(pa.array(~train)), model)
    assert ((score > 0) == labels[~train]).mean() > 0.9
    assert np.isfinite(toxicity.score_texts(pa.array([None, "", "a"]), model)).all()
