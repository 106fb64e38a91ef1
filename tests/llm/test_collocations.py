"""Phrase mining against a plain count of every phrase, on made-up texts."""

import collections
import random
import re

import pytest

from retailflow.llm import collocations as mining

SCHEMA = "doc_id bigint, text string, lang string, phrase string, slice int, a int"


def plain(rows, least, top):
    found, total = collections.defaultdict(collections.Counter), collections.Counter()
    for _, text, lang, *_ in rows:
        lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for k in (1, 2, 3):
                found[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    want = []
    for lang, counts in found.items():
        frequent = {p: a for p, a in counts.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in frequent.items():
            if any(100 * b >= 50 * a for q, b in frequent.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, _, left, right = min((10 ** 6 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]])
                                        for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), left, right))
        want += [(lang, i, p.decode(), -a, left, right, total[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(best)[:top], 1)]
    return sorted(want)


@pytest.mark.parametrize("held, burst", [(1_000_000, 4096), (300, 5)])
def test_phrases_match_a_plain_count(spark, monkeypatch, held, burst):
    # Small limits make tables burst and tasks hand on several runs; one partition keeps the work in this process.
    rng = random.Random(9)
    words = ["New", "york", "É", "é", "the", "of", "a\x01b", "\x1f", "x", "😀", "tea", "cup"]
    texts = [" ".join(rng.choices(words, range(12, 0, -1), k=rng.randint(0, 90))) for _ in range(60)]
    texts = [re.sub(" x ", rng.choice([", ", "\n", "\t", "x. ", "\x0b"]), t) for t in texts]
    texts += [None, "", "  ", "...", "go go go go " * 40, " ".join(rng.choices(words, k=5000))]
    rows = [(i, t, ["en", "fr", None][i % 3], "", 0, 0) for i, t in enumerate(texts)]
    rows += rows[:5]
    monkeypatch.setattr(mining, "_HELD", held)
    monkeypatch.setattr(mining, "_BURST", burst)
    monkeypatch.setattr(mining, "_STEP", 200)
    df = spark.createDataFrame(rows, SCHEMA)
    batch = df.selectExpr("coalesce(lang, 'und') lang", "cast(text as binary) text").toArrow().to_batches()
    counts = collections.Counter()
    for run in mining._runs(iter(batch), 7):
        for row in run.to_pylist():
            phrases = row["phrases"].split(b"\n")
            assert len(phrases) == len(row["counts"]) == len(set(phrases))
            for phrase, n in zip(phrases, row["counts"]):
                counts[row["lang"], phrase] += n
    for lang in ("en", "fr", "und"):
        assert counts[lang, b""] == sum(n for (name, p), n in counts.items() if name == lang and p and b" " not in p)
    assert sorted(map(tuple, mining.collocations(df, least=4, top=25).collect())) == plain(rows, 4, 25)


def test_tables_without_words(spark):
    nothing = spark.createDataFrame([(1, None, None, "", 0, 0), (2, "", "en", "", 0, 0)], SCHEMA)
    assert mining.collocations(nothing).count() == 0
    assert mining.collocations(nothing.where("doc_id = 9")).count() == 0
