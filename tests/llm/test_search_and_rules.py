"""Hard negatives, ranked search and quality rules against plain versions.  All texts and vectors are made up here."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.llm.hard_negatives import hard_negatives
from ledgerline.llm.quality_rules import BASE_RULES, STOP_WORDS, TEXT_RULES, Rule, broken_rules, text_counts, with_counts
from ledgerline.llm.queries import benchmark_matches, ruled_documents
from ledgerline.llm.ranked_search import ranked_documents

VECTORS = "vec_id long, label int, vector array<long>, anchor_id string"
DOCS = "doc_id long, text string, places string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def wanted_negatives(rows, anchors):
    found = set()
    for a, label, vector, _ in anchors:
        scored = sorted((-int(np.dot(vector, v)), i, other) for i, other, v, _ in rows if i != a)
        for p, positive, _ in [s for s in scored if s[2] == label][:5]:
            near = [(-s, i) for s, i, other in scored if other != label and -80 * p <= -100 * s <= -100 * p][:5]
            found |= {(a, positive, rank, i, -p, s) for rank, (s, i) in enumerate(near, 1)}
    return found


def test_hard_negatives_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    centres = draw.normal(0, 60, (6, 12))
    vectors = [np.rint(centres[i % 6] * draw.choice([0.2, 1, 3]) + draw.normal(0, 25, 12)).astype(int).tolist() for i in range(500)]
    vectors[20:30] = [vectors[20]] * 10  # ties
    vectors[40], vectors[41] = [0] * 12, [-x for x in vectors[0]]
    rows = [(i, int(draw.integers(0, 3)), v, "kept out") for i, v in enumerate(vectors)]
    anchors = rows[::10] + [rows[41]]
    odd = [(None, 1, vectors[0], ""), (900, None, vectors[0], ""), (901, 1, None, ""), (902, 1, [5] * 3, "")]
    found = hard_negatives(spark.createDataFrame(rows + odd, VECTORS), spark.createDataFrame(anchors + odd[:3], VECTORS), shard_rows=150, anchor_rows=30)
    got = [tuple(r) for r in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    assert len(got) == len(set(got)) > 300
    assert set(got) == wanted_negatives(rows, anchors)


def test_hard_negatives_without_rows(spark):
    none, one = spark.createDataFrame([], VECTORS), spark.createDataFrame([(1, 1, [1, 2], "")], VECTORS)
    assert [hard_negatives(a, b).count() for a, b in ((none, one), (one, none), (none, none), (one, one))] == [0] * 4


def terms(text):
    return Counter(TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")))


def wanted_ranking(docs, items):
    held = [(i, terms(text)) for i, text in docs if terms(text)]
    n, total = len(held), sum(sum(t.values()) for _, t in held)
    holding = Counter(w for _, t in held for w in t)
    found = set()
    for item, text in set(items):
        scores = []
        for i, own in held:
            m = 25 + 75 * sum(own.values()) * n // total
            scores.append((-sum(times * math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1))) * (10**9 * own[w] // (1000 * own[w] + 8 * m))
                                for w, times in terms(text).items() if own[w]), i))
        found |= {(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:10], 1)}
    return found


@pytest.fixture(scope="module")
def texts():
    draw = np.random.default_rng(8)
    names = [f"{a}{b}" for a in ("ba", "Ko", "li", "mu", "té", "x9") for b in ("ra", "so", "ti", "nö", "-xx", ".")]
    made = [" ".join(draw.choice(names, draw.integers(1, 80))) for _ in range(700)]
    return made + [made[3]] * 15 + [None, "", "... --", "Straße ÀB àb", "ko " * 30_000]


def test_ranking_equals_brute_force(spark, texts):
    docs = [*enumerate(texts), (None, texts[5])]
    items = [(i, t) for i, t in enumerate(texts[:12] + texts[-6:-1])] + [(0, texts[0]), (50, "nowhere else"), (51, "ÀB")]
    frame = spark.createDataFrame([(*d, "other") for d in docs], DOCS).repartition(3)
    for block_terms in (2_000_000, 500):
        got = [tuple(r) for r in ranked_documents(frame, spark.createDataFrame(items, "item_id int, text string"), block_terms=block_terms).collect()]
        assert len(got) == len(set(got)) > 100
        assert set(got) == wanted_ranking(docs, items)


def test_ranking_without_rows(spark):
    docs, items = "doc_id long, text string", "item_id string, text string"
    for rows, asked in (([], [("a", "b")]), ([(1, "b")], []), ([(1, None)], [("a", "b")]), ([(1, "b")], [("a", None)]), ([(1, "b")], [("a", "c")])):
        found = ranked_documents(spark.createDataFrame(rows, docs), spark.createDataFrame(asked, items))
        assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0


def wanted_counts(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = Counter(zip(words, words[1:], words[2:]))
    inside = {i + k for i, run in enumerate(zip(words, words[1:], words[2:])) if runs[run] > 1 for k in range(3)}
    return {"n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
            "n_exclamations": (text or "").count("!"), "n_repeat_words": len(inside), "n_lines": len(lines), "n_dup_lines": len(lines) - len(set(lines)),
            "n_stop_words": sum(w in STOP_WORDS or w in [s.capitalize() for s in STOP_WORDS] for w in words),
            "n_letterless_words": sum(not any(c.isalpha() for c in w) for w in words)}


ODD_TEXTS = [None, "", " \n\t", "a", "a b", "a b c", "a a a", "a a a a", "a b a b a b a", "x\ny\nx\n\nx \nx", "THE the The # *$ %& | <> 12 !!", "ü ü 🙂🙂\r\n\x0b🙂🙂\r\n",
             "a b c d a b c", "one two three\n" * 3000, "w" * 100_000, "- a\n• b\nc...\nd…  ", "\x00 a \x00"]


def test_counts_equal_plain_python(spark, texts):
    for text, counts in spark.createDataFrame([(t,) for t in ODD_TEXTS + texts], "text string").select("text", text_counts(F.col("text"))).collect():
        assert {k: counts[k] for k in wanted_counts(text)} == wanted_counts(text), text[:50]
    last = with_counts(spark.createDataFrame([(ODD_TEXTS[-2], 1)], "text string, counts int")).first().counts
    assert (last.n_bullet_lines, last.n_cut_lines) == (2, 2)


def test_rules_use_no_python_and_hold_at_their_limits(spark):
    rules = [Rule("short", "n_words", least=2), Rule("long words", "word_chars", "n_words", most=300)]
    docs = spark.createDataFrame([(1, "abc abc"), (2, "abc"), (3, "abcd abc"), (4, "abcd"), (5, None)], "doc_id int, text string")
    judged = with_counts(docs).select("doc_id", broken_rules(F.col("counts"), rules).alias("broken"))
    assert {r.doc_id: r.broken for r in judged.collect()} == {1: [], 2: ["short"], 3: ["long words"], 4: ["short", "long words"], 5: ["short"]}
    plan = judged._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def test_queries_of_a_folder(spark, tmp_path):
    good = "The house stood on a hill and the wind came from the sea with rain, so we went in. " + "".join(f"The part{i} and new{i} were far{i}. " for i in range(12))
    texts = [good, good.upper() + "!!", "short", None, "same old words " * 40, good.replace(". ", ". # ")]
    spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(7, good)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    judged = {r.doc_id: r for r in ruled_documents(spark, str(tmp_path)).collect()}
    assert [judged[i].base_failed for i in range(6)] == [False, False, True, True, True, False]
    assert [judged[i].kept for i in range(6)] == [True, False, False, False, False, False]
    for i, text in enumerate(texts):
        want = wanted_counts(text)
        assert [judged[i][c] for c in ("n_words", "n_dup_lines", "n_repeat_words")] == [want[c] for c in ("n_words", "n_dup_lines", "n_repeat_words")]
        assert judged[i].base_failed == (want["n_words"] < 50 or 100 * want["n_repeat_words"] > 50 * want["n_words"])
    assert {tuple(r) for r in benchmark_matches(spark, str(tmp_path)).collect()} == wanted_ranking([*enumerate(texts)], [(7, good)])


def test_default_rules_name_known_counts(spark):
    known = spark.range(1).select(text_counts(F.lit("a")).alias("c")).schema["c"].dataType.names
    assert {x for rule in BASE_RULES + TEXT_RULES for x in (rule.part, rule.whole) if x} <= {*known}
