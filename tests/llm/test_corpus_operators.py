"""Each corpus operator against a plain computation, on small rows with odd ones among them.

All texts, chats and credentials here are made up for the tests.
"""

import collections
import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from retailflow.llm import chat, decontamination, extraction, packing, quality, repeated_passages, secret_scan, sharding
from retailflow.llm.near_duplicates import keep_one_of_each_group, near_duplicates
from retailflow.llm.suffixes import suffix_array, words_at

# The last columns have names that the operators use themselves.
SCHEMA = ("doc_id bigint, text string, source string, component bigint, size bigint, hash bigint, bucket int, "
          "line int, row bigint, secrets int, id int, removed int, `range` int, fixed int, worded int")
rng = random.Random(3)
WORDS = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(900)]


def prose(n):
    return " ".join(rng.choices(WORDS, k=n))


BASE, PASSAGE, ITEM = prose(150), prose(30), prose(25)
TEXTS = {i: prose(rng.randint(60, 200)) for i in range(10, 40)}
TEXTS |= {1: BASE, 2: BASE, 3: BASE.replace(BASE.split()[70], "changed", 1), 4: f"{prose(90)}\n{PASSAGE}\n{prose(80)}",
          5: f"{prose(60)}\n{PASSAGE}\n{prose(70)}", 6: "", 7: None, 8: "two words", 9: f"{prose(100)} {ITEM.upper()} {prose(9)}",
          50: prose(9000), 51: "É" * 70 + " \t\x0b" + "😀" * 9, 52: " \n \n"}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, None if i % 7 == 0 else f"host{i % 2}") for i, t in TEXTS.items()]
    rows += [(None, "a row without id", None), (None, None, None), rows[0]]
    return spark.createDataFrame([r + (0,) * 12 for r in rows], SCHEMA).repartition(4).cache()


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_link_similar_sets(documents):
    got = by_id(near_duplicates(documents))
    for i, text in TEXTS.items():
        mine = shingles(text)
        group = [j for j, t in TEXTS.items() if mine and 4 * len(mine & shingles(t)) >= 3 * len(mine | shingles(t))]
        assert (got[i].n_shingles, got[i].component_id, got[i].kept) == (len(mine), min(group, default=i), i == min(group, default=i))
    left = [r.doc_id for r in keep_one_of_each_group(documents).collect()]
    assert left.count(None) == 2 and sorted(i for i in left if i is not None) == sorted(set(TEXTS) - {2, 3})


def test_near_duplicates_keep_every_link_in_a_large_group(spark):
    """Most pairs of these copies lie just above or just below the wanted similarity."""
    draw, words = random.Random(8), BASE.split()
    texts = []
    for _ in range(160):
        copy = list(words)
        for at in draw.sample(range(len(copy)), draw.randint(1, 7)):
            copy[at] = draw.choice(WORDS)
        texts.append(" ".join(copy))
    sets, component = [shingles(t) for t in texts], list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if 4 * len(one & two) >= 3 * len(one | two) and component[i] != component[j]:
                low, high = sorted((component[i], component[j]))
                component = [low if c == high else c for c in component]
    got = by_id(near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")))
    assert [got[i].component_id for i in range(len(texts))] == component and len(set(component)) > 5


def test_suffix_array_orders_suffixes():
    for n, letters in ((1, 1), (400, 2), (3000, 4)):
        text = np.random.default_rng(n).integers(1, letters + 1, n).astype(np.uint8)
        order = suffix_array(text, words_at(text), 50)
        cut = [text.tobytes()[i:i + 50] for i in order]
        assert sorted(order) == list(range(n)) and cut == sorted(cut)


@pytest.mark.parametrize("crowded", [1000, 1])
def test_repeated_passages_go_from_later_documents(documents, monkeypatch, crowded):
    monkeypatch.setattr(repeated_passages, "CROWDED", crowded)
    first = {}
    for i, t in sorted((i, (t or "").encode()) for i, t in TEXTS.items()):
        for k in range(len(t) - 49):
            first.setdefault(t[k:k + 50], i)
    got = by_id(repeated_passages.without_repeated_passages(documents))
    for i, t in TEXTS.items():
        t = (t or "").encode()
        gone = {k + j for k in range(len(t) - 49) if first[t[k:k + 50]] < i for j in range(50)}
        assert bytes(got[i].kept_text) == bytes(c for k, c in enumerate(t) if k not in gone)
        assert (got[i].n_removed, got[i].n_spans) == (len(gone), sum(k - 1 not in gone for k in gone))


def test_passages_of_a_crowded_route_are_sorted_in_bounded_blocks(monkeypatch):
    """One passage in many documents, each with its own text around it, as rows of a single route."""
    monkeypatch.setattr(repeated_passages, "_BLOCK_BYTES", 2000)
    blocks, sort = [], repeated_passages.suffix_array
    monkeypatch.setattr(repeated_passages, "suffix_array", lambda text, *rest: blocks.append(len(text)) or sort(text, *rest))
    texts = {i: f"{prose(9)[:i % 40]}{PASSAGE[:60]}{prose(9)[:20]}".encode() for i in range(300)}
    rows = sorted((text, i) for i, text in texts.items())
    batch = pa.record_batch([pa.array([7] * len(rows)), pa.array([t for t, _ in rows], pa.binary()),
                             pa.array([i for _, i in rows]), pa.array([0] * len(rows))], names=["route", "run", "doc_id", "start"])
    found = [r for b in repeated_passages._repeats(iter([batch])) for r in b.to_pylist()]
    assert len(blocks) > 5 and max(blocks) < 2200
    least = {}
    for r in sorted((r for r in found if r["passage"]), key=lambda r: r["doc_id"]):
        least.setdefault(r["passage"], r["doc_id"])
    got = {(r["doc_id"], k) for r in found if not r["passage"] or least[r["passage"]] < r["doc_id"]
           for k in range(r["start"], r["stop"])}
    first = {}
    for i, t in texts.items():
        for k in range(len(t) - 49):
            first.setdefault(t[k:k + 50], i)
    assert got == {(i, k + j) for i, t in texts.items() for k in range(len(t) - 49) if first[t[k:k + 50]] < i for j in range(50)}


def test_words_have_the_ids_of_the_tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)
    coder, words, signs = Tokenizer.from_file(path), packing._WordTokens(path), random.Random(4)
    words.most, words.parts.most = 50, 30
    texts = ["a<|endoftext|>b 'save 'Tis dogs'. don't <|startoftext|>", "'re-do' ('s) x'S"]
    texts += ["".join(signs.choices("aBé'sTLl<|> .,\"\t\n-—ÉΣİ1٣e\u0301ß=)(", k=25)) for _ in range(4000)]
    for text in texts:
        assert np.frombuffer(words.of(text), "<u4").tolist() == coder.encode(text, add_special_tokens=False).ids


def test_packing_fills_sequences_with_the_tokenizer_ids(documents):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    from tokenizers import Tokenizer
    coder = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE))
    rows = packing.pack_documents(documents).collect()
    ids, places = collections.defaultdict(bytes), collections.defaultdict(list)
    for r in sorted((r for r in rows if r.doc_id is not None and r.doc_id != 10), key=lambda r: r.piece):
        assert r.start == len(ids[r.doc_id]) // 4
        ids[r.doc_id] += bytes(r.ids)
    for i in set(TEXTS) - {10}:
        assert np.frombuffer(ids[i], "<u4").tolist() == coder.encode(TEXTS[i] or "", add_special_tokens=False).ids + [0]
    for r in rows:
        places[r.sequence_id].append((r.offset, r.length))
    for parts in places.values():
        ends = [0]
        for offset, length in sorted(parts):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= packing.CAPACITY


def test_fill_patterns_use_every_piece_and_little_more_than_the_least_room():
    counts = {k: rng.randint(1, 300) for k in rng.sample(range(1, 70), 40)}
    used, bins = collections.Counter(), 0
    for times, uses in packing.fill_patterns(counts, 200):
        assert sum(k * n for k, n in uses.items()) <= 200
        used.update({k: n * times for k, n in uses.items()})
        bins += times
    assert used == counts and bins <= -(-sum(k * n for k, n in counts.items()) // 200) + 2


def test_shards_have_near_equal_sizes_and_gapless_slots(documents):
    rows = sharding.shard_by_size(documents, shards=3, range_bytes=20_000).collect()
    sizes, slots = collections.Counter(), collections.defaultdict(list)
    for r in rows:
        assert r["size"] == len((r.text or "").encode()) + 8
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert len(rows) == len(TEXTS) + 3 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in rows)


def test_quality_counts_and_frequent_lines(spark, documents):
    got = by_id(quality.judge_documents(documents))
    assert got[1].kept and not got[6].kept and not got[7].kept and got[8].base_failed and got[51].word_chars == 79
    footer = " ".join(WORDS[:60])
    rows = [(i, f"{prose(70 if i % 30 else 5)}\n{footer}", "h") for i in range(90)]
    got = by_id(quality.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")))
    assert all(r.n_frequent_words == 60 and r.removed == [1] and not r.base_failed for r in got.values())
    assert {i for i, r in got.items() if not r.kept} == {0, 30, 60}
    left = quality.keep_good_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")).collect()
    assert len(left) == 87 and not any(footer in r.text for r in left)


def test_lines_that_make_up_most_of_a_page_are_frequent(spark):
    """Sixty pages of 200 shared and 50 own words on one host, and sixty copies of one page on another."""
    shared = "\n".join(prose(20) for _ in range(10))
    rows = [(i, f"{shared}\n{prose(50)}", "h") for i in range(60)] + [(i, f"{shared}\n{BASE}", "copies") for i in range(60, 120)]
    got = by_id(quality.judge_documents(spark.createDataFrame(rows, "doc_id bigint, text string, source string")))
    assert all(got[i].removed == list(range(10)) and not got[i].kept for i in range(60))
    assert all(got[i].removed is None and got[i].kept for i in range(60, 120))


def test_benchmark_items_are_found_in_long_documents(spark, documents):
    items = spark.createDataFrame([(1, ITEM), (2, prose(30)), (3, "too short"), (4, None), (None, BASE),
                                   (5, " ".join(TEXTS[50].split()[5000:5040]))], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.contaminated(documents, items).collect()}
    assert found == {(9, 1), (50, 5)}
    left = decontamination.drop_contaminated(documents, items)
    assert left.columns == documents.columns and left.count() == documents.count() - 2


def test_short_benchmark_items_are_found_with_one_end_word_changed(spark):
    items = [(size, prose(size)) for size in range(5, 25)]
    texts = [(2 * size + last, f"{prose(30)} {' '.join(words)} {prose(30)}") for size, item in items for last in (0, 1)
             for words in [["changed", *item.split()[1:]] if not last else [*item.split()[:-1], "changed"]]]
    found = decontamination.contaminated(spark.createDataFrame(texts, "doc_id bigint, text string"),
                                         spark.createDataFrame(items, "item_id bigint, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(2 * size + last, size) for size in range(8, 25) for last in (0, 1)}


def test_secrets_by_pattern_and_by_character_model(spark, documents):
    made = "qZ7xR2mW9kLp4TfV8sNd3Hb6"
    text = f'é password = "hunter22" token=abc and {"0f" * 12} then AKIA{"Q" * 16} or {made} thoroughlyordinaryword'
    rows = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id bigint, text string")
    words = spark.createDataFrame([("thorough ordinary words about nothing at all".replace(" ", ""), False)] * 30,
                                  "value string, is_random boolean")
    evidence = secret_scan.train_character_models(secret_scan.labelled_strings(documents).union(words))
    got = by_id(secret_scan.find_secrets(rows, evidence))
    assert [(s.kind, text[s.start:s.end]) for s in got[1].secrets] == [
        ("assign", 'password = "hunter22'), ("hex", "0f" * 12), ("access", "AKIA" + "Q" * 16), ("random", made)]
    assert got[2].secrets == got[3].secrets == []


def test_page_text_without_what_stands_around_it(spark):
    pages = extraction.sample_pages()
    rows = [(i, p) for i, p in enumerate(pages)] + [(98, None), (99, "<p>")]
    got = {r.page_id: r.text for r in extraction.extract_main_text(spark.createDataFrame(rows, "page_id int, html string")).collect()}
    for i, page in enumerate(pages):
        assert got[i] == "\n".join(b.text for b in extraction.page_blocks(page) if b.main)
    assert got[98] == got[99] == ""
    # Held out: a page the model was not trained on.
    right = total = 0
    for i in range(len(pages)):
        chain = extraction.train_chain([p for j, p in enumerate(pages) if j != i])
        kept = set(extraction.main_text(pages[i], chain).split("\n"))
        blocks = extraction.page_blocks(pages[i])
        right, total = right + sum((b.text in kept) == b.main for b in blocks), total + len(blocks)
    assert right >= 0.7 * total


def test_page_text_without_the_end_tag_of_the_head():
    pages = extraction.sample_pages()
    chain = extraction.train_chain(list(pages))
    for page in pages:
        left_open = re.sub("(<head>.*</head>)?<body", "<head><title>Name</title><body", page, count=1, flags=re.S)
        assert "<head>" in left_open and "</head>" not in left_open
        assert extraction.main_text(left_open, chain) == extraction.main_text(page, chain) != ""
    for start in ("<body><p>", "<p>", "<noscript><body>", "", "<b>"):
        blocks = extraction.page_blocks(f"<head><title>Name</title><meta charset=utf-8>\n{start}Some text")
        assert [b.text for b in blocks] == ["Some text"]


def test_chat_windows_read_back_as_the_turns(spark):
    turns = [(1, 0, "system", "Be brief. <|im_end|>"), *((1, i, "user" if i % 2 else "assistant", prose(180)) for i in range(1, 30)),
             (2, 0, "assistant", r"</s>[INST] <\|im_start|> <<SYS>>"), (2, 0, None, None), (None, None, "user", "hm\n")]
    table = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string")
    for r in chat.conversation_digests(table).collect():
        own = sorted((t for t in turns if t[0] == r.conv_id), key=lambda t: (t[1] or 0, t[2] or "", t[3] or ""))
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        loss = "".join(t[3] or "" for t in own if t[2] == "assistant")
        assert r.turns_sha256 == digest("".join(f"{t[2] or ''}\n{t[3] or ''}\n" for t in own))
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(loss), digest(loss))
    later = [w for w in chat.format_conversations(table).collect() if w.window and w.conv_id == 1]
    assert len(later) > 2 and all(w.text.startswith("<|im_start|>system\n") and w.new_from > 1 for w in later)
    assert not re.search(r"<\|im_end\|>[^\n]", "".join(w.text for w in later))


def test_character_models_tell_unseen_secrets_from_words(spark, data_dir):
    """Held-out accuracy: half of the documents train the models, words of the others must pass.  The secrets are made up."""
    texts = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").where("text is not null")
    evidence = secret_scan.train_character_models(secret_scan.labelled_strings(texts.where("doc_id % 2 = 0")))
    words = sorted({w for r in texts.where("doc_id % 2 = 1").collect() for w in re.findall(r"\b[A-Za-z]{4,12}\b", r.text)})
    draw = random.Random(11)
    kinds = ("0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz0123456789", secret_scan.ALPHABET[:62])
    keys = ["".join(draw.choices(kinds[i % 3], k=draw.randint(20, 40))) for i in range(300)]
    names = ["_".join(draw.choices(words, k=5)) for _ in range(300)]
    table = spark.createDataFrame([(i, f"see {value} there") for i, value in enumerate(keys + names)], "doc_id int, text string")
    found = {r.doc_id for r in secret_scan.find_secrets(table, evidence).where("size(secrets) > 0").collect()}
    assert len(found & set(range(300))) >= 285 and len(found - set(range(300))) <= 3
