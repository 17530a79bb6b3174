"""Corpus operators on small documents, against plain Python that looks at everything."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from probewise.llm import decontamination, mixture, packing, passages, quality, simhash
from probewise.llm.components import components
from probewise.session import run_folder

SCHEMA = "doc_id long, text string, source string, words int, part string"
VOCABULARY = [f"w{i}" for i in range(300)]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(VOCABULARY) for _ in range(n))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Copies, near copies, shared passages, odd white space, null and empty texts; columns named like the operators' own."""
    rng = random.Random(3)
    shared, base = sentence(rng, 20), sentence(rng, 400)
    texts = [None, "", " \n\t", "one", "two words", base, base, base + " end", base.replace("w7", "W7"), f"{shared}\n\n{sentence(rng, 30)}"]
    texts += [f"{sentence(rng, 15)}  {shared} {sentence(rng, 9)}" for _ in range(6)]
    texts += [sentence(rng, rng.randint(1, 60)) for _ in range(30)]
    texts += [" ".join(["again and again we say it so"] * 9), "a\u00a0b\u2003c " * 12, "é\U0001f600 " * 25, sentence(rng, 3000)]
    return [(i, t, (None, "a", "b", "c")[i % 4], i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def cut(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def test_repeated_windows_and_lines(docs, rows):
    found = {r.row.doc_id: r for r in quality.judge(docs).collect()}
    assert len(found) == len(rows)
    for doc_id, text, *_ in rows:
        words = cut(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
        r = found[doc_id]
        assert (r.n_words, r.n_repeat_words) == (len(words), len(covered))
        assert r.base_failed == (len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_good_documents_keep_their_columns(docs, none):
    kept = quality.keep_good(docs)
    assert kept.columns == docs.columns
    assert quality.keep_good(none).count() == 0


def test_junk_is_rejected(spark):
    good = "the cat sat on a mat and it was as warm as the sun that day in the old town by the sea"
    junk = [" ".join(w + "###" for w in good.split()), " ".join(w.upper() + "!!" for w in good.split()), " ".join(w for w in good.split() for _ in range(6))]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate([good, *junk])], "doc_id long, text string")
    assert [r.doc_id for r in quality.keep_good(frame).collect()] == [0]


def test_fingerprint_is_a_majority_vote():
    words = "The cat the CAT the cat sat".lower().split()
    hashes = [xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert int.from_bytes(simhash.fingerprint(b"The cat the\tCAT the cat sat")) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(b" \n") == bytes(8)
    assert int.from_bytes(simhash.fingerprint(b"One two")) == xxh64_intdigest(b"one two", 42)


def test_masks_miss_any_three_bits():
    masks = simhash.covering_masks(3)
    rng = random.Random(1)
    for _ in range(5000):
        bits = sum(1 << b for b in rng.sample(range(64), 3))
        assert any(not m & bits for m in masks)


@pytest.mark.parametrize("full_key", [2048, 4])
def test_every_near_fingerprint_is_reached(spark, scratch, monkeypatch, full_key):
    monkeypatch.setattr(simhash, "FULL_KEY", full_key)
    rng = random.Random(5)
    prints = {0}
    for _ in range(12):
        at = rng.getrandbits(64)
        for _ in range(25):
            prints.add(at)
            for b in rng.sample(range(64), rng.randint(1, 5)):
                at ^= 1 << b
    values = sorted(prints)
    group = list(range(len(values)))
    for i, a in enumerate(values):
        for j in range(i):
            if (a ^ values[j]).bit_count() <= 3 and group[i] != group[j]:
                group = [group[j] if g == group[i] else g for g in group]
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(s,) for s in signed], "print long"))
    found = {r.node: r.component for r in components(spark, links, scratch).collect()}
    assert Counter(Counter(found.get(s, s) for s in signed).values()) == Counter(Counter(group).values())


def test_one_document_of_each_group_stays(spark, docs, rows, none, scratch):
    kept = simhash.keep_one(spark, docs.unionByName(docs.filter("doc_id = 5")), scratch)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert len(ids) == len(set(ids))
    assert 5 in ids and not {6, 8} & set(ids)
    assert 0 in ids and not {1, 2} & set(ids)
    assert simhash.keep_one(spark, none, f"{scratch}-none").count() == 0


def test_components_of_a_long_chain(spark, scratch):
    order = random.Random(2).sample(range(500), 500)
    links = spark.createDataFrame([*zip(order, order[1:], strict=False), (7, 7), (None, 3)], "a long, b long")
    assert {(r.node, r.component) for r in components(spark, links, scratch).collect()} == {(i, 0) for i in range(1, 500)}


@pytest.mark.parametrize("block_words", [100, 1_000_000])
def test_passages_of_earlier_documents_go(docs, rows, monkeypatch, block_words):
    monkeypatch.setattr(passages, "BLOCK_WORDS", block_words)
    found = {r.doc_id: r for r in passages.repeated_passages(docs).collect()}
    seen: dict[tuple, int] = {}
    for doc_id, text, *_ in rows:
        words = cut(text)
        gone = set()
        for i in range(len(words) - 12):
            if seen.setdefault(tuple(words[i : i + 13]), doc_id) < doc_id:
                gone.update(range(i, i + 13))
        assert found[doc_id].kept.encode() == b" ".join(w for i, w in enumerate(words) if i not in gone)
        assert gone == {j for p in found[doc_id].passages for j in range(p.start, p.start + p.length)}
        assert all(p.source < doc_id for p in found[doc_id].passages)


def test_no_passages_without_documents(none):
    assert passages.repeated_passages(none).count() == 0


def edit_distance(pattern: str, text: str) -> int:
    """Smallest distance between ``pattern`` and a part of ``text``, by the full table."""
    row = [0] * (len(text) + 1)
    for i, p in enumerate(pattern, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (p != t)))
        row = new
    return min(row)


def test_bit_parallel_distance():
    rng = random.Random(4)
    for _ in range(400):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (9, 30))
        assert decontamination.distance_within(pattern, text, 99) == edit_distance(pattern, text)


def test_items_are_found_with_errors(spark, docs):
    rng = random.Random(6)
    item = "which of these towns lies furthest from the sea and why did it grow so late"
    budget = int(decontamination.ERRORS_PER_CHARACTER * len(item))

    def changed(n: int) -> str:
        at = set(rng.sample(range(len(item)), n))
        return "".join("#" if i in at else c for i, c in enumerate(item))

    texts = [f"{sentence(rng, 50)} {changed(n)} {sentence(rng, 5)}" for n in (0, 1, budget)] + [f"so {item[:40]}", None, changed(3 * budget)]
    texts.append(item.upper().replace(" ", "\n "))
    frame = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, distance int")
    tests = spark.createDataFrame([(1, item), (2, None), (3, "the"), (None, item), (1, item), (4, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in decontamination.contaminated(frame, tests).collect()}
    assert found == {(0, 1, 0), (1, 1, 1), (2, 1, budget), (6, 1, 0)}
    assert {r.doc_id for r in decontamination.keep_clean(frame, tests).collect()} == {3, 4, 5}
    assert decontamination.contaminated(frame, tests.limit(0)).count() == 0


def test_every_copy_within_a_tenth_is_found():
    rng = random.Random(11)
    items = [(n, sentence(rng, rng.randint(16, 70))) for n in range(6)]
    search = decontamination.Items(items, decontamination.ERRORS_PER_CHARACTER)
    for n, item in items * 3:
        copy = list(item)
        for at in sorted(rng.sample(range(len(item)), len(item) // 10), reverse=True):
            copy[at : at + 1] = rng.choice(["", "#", copy[at] + "w"])
        text = f"{sentence(rng, rng.randint(0, 40))} {''.join(copy)} {sentence(rng, 9)}"
        expected = {i: d for i, t in items if (d := edit_distance(t, text)) <= len(t) // 10}
        assert n in expected
        assert {m["item_id"]: m["distance"] for m in search.matches(text)} == expected


def test_items_without_spaces_are_found(spark):
    items = ["下列哪座城市离海最远", "次のうち海から最も遠い町はどれですか", "เมืองใดต่อไปนี้อยู่ไกลจากทะเลมากที่สุด", "x + y = 3 ?", "海", "seaside"]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    frame = spark.createDataFrame([(i, f"so: {t}!") for i, t in enumerate(items)], "doc_id long, text string")
    found = {(r.doc_id, r.item_id, r.distance) for r in decontamination.contaminated(frame, tests).collect()}
    assert found == {(i, i, 0) for i in range(4)}


def test_short_items_are_found_as_whole_words(spark):
    items = ["the Sea", "海", "n't", "?", "", "2 + 2"]
    texts = ["near the\nsea.", "near the seaside", "bathe sea", "上海市", "so isn't it?", "12 + 2", "(2 + 2)", "?", None]
    tests = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {tuple(r) for r in decontamination.contaminated(frame, tests, short_items=True).collect()}
    assert found == {(0, 0, 0), (3, 1, 0), (6, 5, 0)}
    assert {r.doc_id for r in decontamination.keep_clean(frame, tests, short_items=True).collect()} == {1, 2, 4, 5, 7, 8}
    assert decontamination.keep_clean(frame, tests).count() == len(texts)


def test_blocks_of_items_are_searched_one_by_one(spark, monkeypatch, capsys):
    rng = random.Random(12)
    items = [(i, sentence(rng, 12)) for i in range(9)]
    texts = [f"{sentence(rng, 9)} {t} {sentence(rng, 9)}" for _, t in items] + [None, "", sentence(rng, 40), f"{items[0][1]} {items[8][1]}"]
    frame = spark.createDataFrame([(None if i == 3 else i % 12, t) for i, t in enumerate(texts)], "doc_id long, text string")
    tests = spark.createDataFrame(items, "item_id long, text string")
    expected = sorted(decontamination.contaminated(frame, tests).collect(), key=str)
    monkeypatch.setattr(decontamination, "BLOCK_CHARACTERS", 150)
    found, clean = decontamination.contaminated(frame, tests), decontamination.keep_clean(frame, tests)
    assert len(expected) == 11 and sorted(found.collect(), key=str) == expected
    assert clean.columns == frame.columns and sorted(clean.collect(), key=str) == sorted(frame.collect()[9:12], key=str)
    found.explain()
    clean.explain()
    assert "EvalPython" not in capsys.readouterr().out  # no search, and so no items, are left in the plans


def test_targets_fill_up_to_the_caps(spark):
    rng = random.Random(8)
    sizes = {f"s{i:02}": rng.choice([0, 1, 10, 500, 9000]) for i in range(11)} | {None: 40}
    frame = spark.createDataFrame(list(sizes.items()), "source string, size long")
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s)))}
    capped: set = set()
    while True:  # clamp and share out again until nothing is above its cap
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in capped)
        free = sum(weight[s] for s in sizes if s not in capped)
        over = {s for s in sizes if s not in capped and left * weight[s] / free > 2 * sizes[s]}
        if not over:
            break
        capped |= over
    for r in mixture.targets(frame).collect():
        assert r.target == pytest.approx(2 * sizes[r.source] if r.source in capped else left * weight[r.source] / free)


def test_mixture_meets_targets_and_repeats(spark, docs, none, scratch):
    first, second = (sorted(mixture.mix(spark, docs, f"{scratch}-{i}").collect()) for i in range(2))
    assert first == second
    taken, target = Counter(), {}
    for r in first:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source_size] += r.taken
        target[r.source_size] = r.target
    assert all(abs(taken[s] - t) <= 0.5 for s, t in target.items())
    mixed = mixture.repeat_documents(spark, docs, f"{scratch}-2")
    assert mixed.columns == docs.columns
    assert sum(len(cut(r.text)) for r in mixed.collect()) == sum(taken.values())
    assert mixture.mix(spark, none, f"{scratch}-3").count() == 0


def test_documents_without_an_id_are_spread(spark, scratch):
    rng = random.Random(13)
    frame = spark.createDataFrame([(None, sentence(rng, rng.randint(1, 9)), "a") for _ in range(500)], "doc_id long, text string, source string")
    found = mixture.mix(spark, frame, scratch, share=0.5).collect()
    assert abs(sum(r.taken for r in found) - 0.5 * sum(r["size"] for r in found)) <= 0.5
    stored = spark.read.parquet(f"{scratch}/sizes")
    assert stored.select("slot").distinct().count() > 300


def test_best_fit_takes_the_fullest_row():
    rng = random.Random(9)
    lengths = [rng.randint(1, 50) for _ in range(400)]
    rows = packing.best_fit(lengths, 50)
    assert sorted(i for row in rows for i in row) == list(range(400))
    free: list[int] = []
    for n in sorted(lengths, reverse=True):  # look at every row
        fits = [f for f in free if f >= n]
        if fits:
            free.remove(min(fits))
        free.append((min(fits) if fits else 50) - n)
    assert sorted(50 - sum(lengths[i] for i in row) for row in rows) == sorted(free)


def test_packed_rows_give_texts_back(docs, rows, none):
    vocabulary = packing.Vocabulary.read()
    encoder = packing.Encoder(vocabulary)
    parts: dict[int, dict[int, np.ndarray]] = {}
    for r in packing.pack(docs, vocabulary, row_tokens=64).collect():
        ids, positions = np.frombuffer(r.input_ids, "<u2"), np.frombuffer(r.position_ids, "<u2")
        assert len(ids) == len(positions) == 64
        for doc_id, start, a, b in zip(r.doc_ids, r.starts, r.cu_seqlens, r.cu_seqlens[1:], strict=False):
            parts.setdefault(doc_id, {})[start] = ids[a:b]
            assert positions[a:b].tolist() == list(range(b - a))
    for doc_id, text, *_ in rows:
        ids = np.concatenate([parts[doc_id][k] for k in sorted(parts[doc_id])])
        assert ids[-1] == vocabulary.end
        assert encoder.decode(ids[:-1]) == (text or "")
    assert packing.pack(none, vocabulary).count() == 0


def test_words_are_encoded_as_in_one_go():
    encoder = packing.Encoder(packing.Vocabulary.read())
    for text in ["It's a test, isn't it?\nYes 12.", "a  b   c\n\n d", " lead", "tail \n", "\t tab\u00a0 x", "", "a" * 70_000, " " * 120_000]:
        if len(text) < 50_000:
            assert encoder.encode(text).tolist() == encoder._encoding.encode_ordinary(text)
        assert encoder.decode(encoder.encode(text)) == text


@pytest.mark.parametrize("text", ["ab  cd " * 9000 + "tail", "x" * 60_000 + " y", "word\n\n" * 12_000, "one two " * 8000 + " " * 49_000 + "end"])
def test_long_texts_are_encoded_as_in_one_go(text):
    encoder = packing.encoder(packing.Vocabulary.read())
    assert encoder.encode(text).tolist() == encoder._encoding.encode_ordinary(text)


def test_rows_without_an_id_are_mixed_by_their_own_size(spark, none):
    texts = [f"{'w ' * n}end" for n in (3, 40, 7, 500)]
    table = [(doc, t, "a", 0, "x") for doc in (None, 1) for t in texts] + [(2, None, "a", 0, "x")] * 2 + [(3, texts[0], "a", 0, "x")] * 3
    frame = spark.createDataFrame(table, SCHEMA)
    mixed = mixture.repeat_documents(spark, frame, run_folder(spark, "test"))
    assert mixed.columns == frame.columns
    found = mixed.collect()
    size = sum(len(cut(r[1])) for r in table)
    # A single source takes its share of all words, whole documents and one part.
    assert sum(len(cut(r.text)) for r in found) == round(mixture.SHARE * size)
    assert sum(r.text is None for r in found) == 2
    assert mixture.repeat_documents(spark, none, run_folder(spark, "test")).count() == 0


def test_stop_words_are_asked_of_known_languages_only(spark):
    russian = "Старый дом стоял у самой реки, и каждое утро над водой поднимался лёгкий туман, который долго не таял под тёплым летним солнцем."
    strange = "zoq wex yub nim kal dov pir tus han gok rel bin fam cun dop wis jor lek sut vam zel qin"
    frame = spark.createDataFrame([(1, russian, "ru"), (2, russian, None), (3, strange, "en")], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in quality.keep_good(frame).collect()) == [1, 2]
    assert quality.keep_good(frame.drop("lang")).count() == 3
