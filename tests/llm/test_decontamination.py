"""Test decontamination against a brute-force n-gram search. Texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, extract_lowercase_words, generate_text
from tests.tables import frame, collect_sorted_rows
from vigilake.llm import decontamination
from vigilake.llm.decontamination import drop_contaminated, find_contamination
from vigilake.llm.winnowing import winnow

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
ITEMS_SCHEMA = "item_id long, text string"


def reference_contamination(text, items, window):
    words = extract_lowercase_words(text, WORD_PATTERN)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item_words = extract_lowercase_words(item, WORD_PATTERN)
        width = min(len(item_words), window)
        ngrams = {
            tuple(item_words[i : i + width]) for i in range(len(item_words) - width + 1)
        } - {()}
        for i in range(len(words) - width + 1):
            if tuple(words[i : i + width]) in ngrams:
                hit_positions.update(range(i, i + width))
                matched_ids.add(item_id)
    return len(words), sorted(hit_positions), sorted(matched_ids - {None})


def test_winnowing_covers_every_window_at_expected_density():
    hashes = np.random.default_rng(0).integers(2**63, size=20_000).astype(np.uint64)
    positions, _ = winnow(hashes, np.array([0, len(hashes)]), 13)
    assert np.diff(positions).max() <= 7
    assert len(positions) == pytest.approx(len(hashes) / 4, rel=0.05)


@pytest.mark.parametrize(
    ("window", "max_contexts"), [(13, 32), (4, 32), (13, 0), (4, 1)]
)
def test_finds_all_ngram_matches(spark, window, max_contexts):
    rng = random.Random(window)

    def make_small_vocab_text(num_words):
        return " ".join(rng.choices(["a", "B,"], k=num_words))

    sizes = [2, 3, 5, 8, 12, 13, 14, 40]
    items = [(size, generate_text(rng, size, "south")) for size in sizes]
    items += [
        (50, make_small_vocab_text(60)),
        (51, "la " * 30),
        (52, "One!"),
        (53, None),
        (54, "?!"),
    ]
    items += [(None, "two words"), items[-6], (55, items[-6][1])]
    texts = [
        *EDGE_CASE_TEXTS,
        make_small_vocab_text(3000),
        "la " * 12,
        "la " * 500,
        *(text for _, text in items),
    ]
    for _, item in items[:8] * 12:
        start = rng.choice([0, 0, 1, 9])
        excerpt = "-".join(item.split()[start : start + rng.randint(11, 15)])
        prefix, suffix = (
            generate_text(rng, rng.randrange(limit)) for limit in (4, 400)
        )
        texts.append(f"{prefix} {excerpt}\n{suffix}")

    docs = frame(spark, "row long, text string", enumerate(texts)).selectExpr(
        "*", "0 AS spans"
    )
    benchmark = frame(spark, ITEMS_SCHEMA, items)
    actual = find_contamination(
        docs, benchmark, window=window, max_contexts=max_contexts
    )
    for text, row in zip(texts, actual.orderBy("row").collect(), strict=True):
        hit_positions = [position for span in row.spans for position in range(*span)]
        assert (row.n_words, hit_positions, row.item_ids) == reference_contamination(
            text, items, window
        )
        assert (row.n_hit, row.contaminated) == (
            len(hit_positions),
            20 * len(hit_positions) >= max(row.n_words, 1),
        )


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    phrase = "which of the following is the best answer to the question below"
    size = 200
    items = [(n, f"item{n} {phrase} choice{n}") for n in range(size)]
    texts = [(n, f"page{n} {phrase} reply{n}") for n in range(size)] + [
        (size, items[7][1])
    ]
    docs = frame(spark, "doc_id long, text string", texts)
    benchmark = frame(spark, ITEMS_SCHEMA, items)
    original_matches = decontamination._matches
    pair_counts = []

    def matches_spy(hits):
        pair_counts.append(hits.count())
        return original_matches(hits)

    monkeypatch.setattr(decontamination, "_matches", matches_spy)
    for options in ({"max_contexts": size}, {}):
        actual = find_contamination(docs, benchmark, **options).filter("n_hit > 0")
        assert collect_sorted_rows(actual, "doc_id", "n_hit", "item_ids") == [
            (size, 14, [7])
        ]
    assert pair_counts[0] > size**2 / 2 and pair_counts[1] < 10


def test_drops_only_rows_at_or_above_threshold(spark):
    item = generate_text(random.Random(0), 13, "south")
    at_threshold, below_threshold, long_text = (
        f"{'x ' * padding}{item}" for padding in (247, 248, 1_200_000)
    )
    clean = [
        (None, "clean"),
        (1, None),
        (2, below_threshold),
        (2, below_threshold),
        (4, long_text),
    ]
    contaminated = [(None, item), (2, item), (3, at_threshold)]
    docs = frame(spark, "doc_id long, text string", clean + contaminated).selectExpr(
        "*", "0 AS document"
    )
    benchmark = frame(spark, ITEMS_SCHEMA, [(1, item)])
    assert collect_sorted_rows(drop_contaminated(docs, benchmark)) == [
        (*row, 0) for row in clean
    ]
    assert drop_contaminated(docs, benchmark.limit(0)).count() == len(
        clean + contaminated
    )
