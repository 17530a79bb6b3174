"""Quality scores, token alignment and resampling on small documents, against plain Python."""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from probewise.llm import alignment, classifier, lookup, resampling
from probewise.session import run_folder

SCHEMA = "doc_id long, text string, row string, times int, piece string"
ODD = [
    None, "", " ", "\n\n", "one", " two  words ", "tab\tand more", "<s>plain</s> <|endoftext|>", "a▁b", "你好, 世界", "é \U0001f600\U0001f600",
    "x" * 700, " " * 60_000 + "end", "A-b C_d 1,000\nlast\n \nline a-b", "same line\nsame line\nsame line",
]


def rows() -> list[tuple]:
    rng = random.Random(8)
    words = [f"{a}{b}" for a in ("ha", "On", "tion", "ér", "st") for b in ("", "ing", "en", "ß", "7")]
    lines = [" ".join(rng.choices(words, k=rng.randint(1, 12))) for _ in range(20)]
    texts = ODD + ["\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(60)]
    found = [(i, t, "x", i, "y") for i, t in enumerate(texts)]
    return [*found, found[-1], (None, texts[-1], "x", 0, "y")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(3)


def fresh(spark) -> str:
    return run_folder(spark, "test")


@pytest.mark.parametrize("most", [1000, 3])
def test_facts_reach_every_row(spark, scratch, most):
    keys = [k for k in range(40) for _ in range(1 + 200 // (k + 1))]
    table = spark.createDataFrame([(i, k) for i, k in enumerate(keys)], "row int, k int")
    facts = spark.createDataFrame([(k, n, -k) for k, n in Counter(keys).items()], "k int, n long, fact int")
    got = [(r.row, r.fact) for r in lookup.attach(table, facts, ["k"], "n", most).collect()]
    assert sorted(got) == [(i, -k) for i, k in enumerate(keys)]


def byte_level() -> dict[str, int]:
    """Bytes behind the characters of a byte-level vocabulary."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}


def aligned_by_hand(texts: list[str | None]) -> list[tuple]:
    """The groups, links and counts of each text, looking at every pair of tokens."""
    folder = os.environ["TOKENIZER_DIR"]
    a_side = Tokenizer.from_file(f"{folder}/{alignment.BYTE_LEVEL_FILE}")
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/{alignment.PIECE_FILE}")
    to_byte, found = byte_level(), []
    for text in texts:
        own = a_side.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(to_byte[c] for c in t)) for i, t in zip(own.ids, own.tokens, strict=True)]
        b = []
        for i in b_side.encode(text or ""):
            piece = b_side.id_to_piece(i)
            b.append((i, bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()))
        if not text or any(b"".join(t for _, t in side) != f" {text}".encode() for side in (a, b)):
            found.append((0, 0, [], Counter()))
            continue
        ends = [np.cumsum([len(t) for _, t in side]).tolist() for side in (a, b)]
        groups = [([], []) for _ in set(ends[0]) & set(ends[1])]
        for side, (ids, own_ends) in enumerate(zip((a, b), ends, strict=True)):
            at = 0
            for (i, _), end in zip(ids, own_ends, strict=True):
                groups[at][side].append(i)
                at += end in ends[1 - side]
        found.append((len(a), len(b), groups, Counter((x, y) for of_a, of_b in groups for x in of_a for y in of_b)))
    counts = Counter(pair for *_, links in found for pair in links)
    best = {}
    for (x, _), n in counts.items():
        best[x] = max(n, best.get(x, 0))
    return [
        (
            n_a, n_b, len(groups), links.total(), ";".join("|".join(",".join(map(str, ids)) for ids in g) for g in groups),
            sum(n for (x, y), n in links.items() if counts[x, y] == best[x]), sum(n * counts[pair] for pair, n in links.items()),
        )
        for n_a, n_b, groups, links in found
    ]


def test_tokens_align_as_by_hand(spark, docs):
    table = rows()
    found = alignment.weigh_links(spark, alignment.align(docs, alignment.Tokenizers.read()), fresh(spark)).collect()
    expected = aligned_by_hand([r[1] for r in table])
    got = Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.groups, r.n_best, r.count_sum) for r in found)
    assert got == Counter((r[0], *e) for r, e in zip(table, expected, strict=True))


def test_groups_without_shared_ends_stay_small():
    """Tokens of two and three bytes that never end together: one group, counted without listing its pairs."""
    side = alignment.Side.of([b"", b"a", b"aa", b"aaaa"])
    aligner = object.__new__(alignment.Aligner)
    aligner.a, aligner.b, aligner._known = side, side, {}
    n = 50_000
    ((groups, links),) = aligner.windows([1, *[3] * n, 1], [2] * (2 * n + 1))
    assert len(groups) < 10 * n
    assert sorted(np.frombuffer(links, np.int64).reshape(-1, 3)[:, 2].tolist()) == [4 * n + 2, n * (2 * n + 1)]


def resampled_by_hand(table: list[tuple], target: list[str | None], min_words: int) -> list[tuple]:
    def buckets(text):
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
        return [crc32(f.encode()) % 100 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:], strict=False)]]

    own = [(r[0], buckets(r[1])) for r in table]
    corpus, wanted = Counter(b for _, found in own for b in found), Counter(b for t in target for b in buckets(t))
    ratio = {b: (wanted[b] + 1) * (corpus.total() + 100) / ((corpus[b] + 1) * (wanted.total() + 100)) for b in range(100)}
    scored = []
    for doc, found in own:
        weight = sum(math.floor(1000 * math.log(ratio[b])) for b in found) // len(found) if found else 0
        h = int(sha256(f"7:{'' if doc is None else doc}".encode()).hexdigest()[:8], 16)
        scored.append((doc, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))))
    eligible = sorted((r for r in scored if r[1] >= 2 * min_words - 1), key=lambda r: (-r[3], r[0] is None, r[0]))
    drawn = len(eligible) * 30 // 100
    ranked = [(*r, i + 1 if i < drawn else None) for i, r in enumerate(eligible)]
    return ranked + [(*r, None) for r in scored if r[1] < 2 * min_words - 1]


def test_draw_is_that_of_plain_python(spark, docs):
    target = spark.createDataFrame([("haing Onen haing",), (None,), ("tion st\nst7",)], "text string")
    found = resampling.resample(spark, docs, target, fresh(spark), share_percent=30, min_words=5, buckets=100)
    assert Counter(map(tuple, found.collect())) == Counter(resampled_by_hand(rows(), [r.text for r in target.collect()], 5))


def made_up_texts(n: int) -> list[tuple[int, str, int]]:
    """Sentences, a fifth of them shouted or spoilt by symbols, with 1 for the good ones; all made up for the test."""
    rng, found = random.Random(2), []
    for i in range(n):
        words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(rng.randint(8, 60))]
        bad = i % 5 == 0
        found.append((i, " ".join(f"{w.upper()}!!" if i % 2 else f"{w}##$" for w in words) if bad else f"{' '.join(words).capitalize()}.", int(not bad)))
    return found


def test_quality_is_learnt_without_bad_examples(spark):
    table = made_up_texts(1500)
    frame = spark.createDataFrame([(i, t, "clash") for i, t, _ in table], "doc_id long, text string, score string")
    good = spark.createDataFrame([(i,) for i, _, y in table if y and i % 3 == 0], "doc_id long")
    model = classifier.train(*classifier.examples(frame.filter("doc_id % 2 = 0"), good))
    assert 0.7 < model.prior < 0.9
    scores = {r.doc_id: r.score for r in classifier.score(frame, model).collect()}
    right = [(scores[i] >= classifier.GOOD_FROM) == bool(y) for i, _, y in table if i % 2]
    assert sum(right) / len(right) > 0.97


def test_odd_texts_have_a_score(spark, docs):
    good = docs.select("doc_id").filter("doc_id > 20")
    model = classifier.train(*classifier.examples(docs, good))
    found = classifier.score(docs, model).collect()
    assert len(found) == len(rows()) and all(0 <= r.score <= 1 for r in found)
    untaught = classifier.train(*classifier.examples(docs.limit(0), good.limit(0)))
    assert {r.score for r in classifier.score(docs, untaught).collect()} == {0.5}


def test_empty_tables_give_no_rows(spark, docs):
    none = docs.limit(0)
    assert alignment.weigh_links(spark, alignment.align(none, alignment.Tokenizers.read()), fresh(spark)).count() == 0
    assert resampling.resample(spark, none, none, fresh(spark)).count() == 0
