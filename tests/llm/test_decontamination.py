import math
import re
from collections import Counter

import numpy as np
import pytest

from duebook.llm import queries
from duebook.llm.arrays import mix_hash
from duebook.llm.bm25 import FULL_SCORE, Bm25Index
from duebook.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from duebook.llm.tables import CorpusFolder
from tests.llm.corpus import replace_words, generate_text, table

BENCHMARK_SCHEMA = "item_id long, question string, answer string"


@pytest.mark.parametrize("min_share", [0.2, 0.5, 0.9])
def test_wand_search_matches_exhaustive_scoring(min_share):
    rng = np.random.default_rng(1)
    entries = [rng.zipf(1.3, rng.integers(3, 40)) % 500 for _ in range(300)]
    query_words = [
        set(rng.zipf(1.3, 60) % 500) | set(entries[i][: i % 40]) for i in range(120)
    ]
    lengths = [len(entry) for entry in entries]
    doc_freq = Counter(word for entry in entries for word in set(entry))

    def bm25_weights(entry: np.ndarray) -> dict[int, float]:
        length_norm = 1.2 * (0.25 + 0.75 * len(entry) / np.mean(lengths))
        idf = {
            word: math.log(1 + (300 - doc_freq[word] + 0.5) / (doc_freq[word] + 0.5))
            for word in entry
        }
        return {
            word: idf[word] * count * 2.2 / (count + length_norm)
            for word, count in Counter(entry).items()
        }

    normalized_scores = {
        (query, entry): sum(scores[word] for word in words & scores.keys())
        / sum(scores.values())
        for entry, scores in enumerate(map(bm25_weights, entries))
        for query, words in enumerate(query_words)
    }
    index = Bm25Index(np.arange(300).repeat(lengths), mix_hash(np.concatenate(entries)))
    query_ids, words = np.array(
        [(query, word) for query, words in enumerate(query_words) for word in words]
    ).T
    terms = index.terms_of(mix_hash(words))
    hits = index.search(query_ids[terms >= 0], terms[terms >= 0], min_share).tolist()
    expected = {
        pair: score for pair, score in normalized_scores.items() if score >= min_share
    }
    assert len(hits) == len(expected) > 10
    assert {
        (query, entry): score / FULL_SCORE for query, entry, score in hits
    } == pytest.approx(expected, abs=1e-4)


@pytest.mark.parametrize("max_index_bytes", [2**20, 3000])
def test_detects_injected_items_without_false_positives(spark, max_index_bytes):
    items = [(i, generate_text(i, 25), generate_text(100 + i, 6)) for i in range(30)]
    items += [
        items[1],
        (40, generate_text(40, 300), "yes"),
        (None, generate_text(41, 20), None),
        (42, None, None),
        (43, "ba", "ko"),
    ]
    item_texts = {
        item_id: f"{question} {answer or ''}" for item_id, question, answer in items
    }
    rows = [
        (
            offset,
            f"{generate_text(500 + offset, offset)} {item_texts[1]} {generate_text(7, 200)}",
        )
        for offset in range(200, 330, 7)
    ]
    rows += [
        (1, item_texts[2].upper().replace(" ", ",\n")),
        (2, replace_words(item_texts[3], 2, 1)),
        (3, item_texts[40]),
        (4, item_texts[None]),
    ]
    rows += [
        (5, f"{generate_text(900, 90_000)} {items[4][1]}? Answer: {items[4][2]}"),
        (None, item_texts[5]),
        (None, item_texts[5]),
    ]
    rows += [
        (10, " ".join(reversed(item_texts[6].split()))),
        (11, item_texts[8][:40]),
        (12, None),
        (13, ""),
        (14, "ba ko"),
    ]
    leaks = find_leaks(
        table(spark, rows),
        table(spark, items, BENCHMARK_SCHEMA),
        max_index_bytes=max_index_bytes,
    ).collect()
    # The trailing filler in each offset document uses seed 7, so it starts with item 7's question.
    expected = [
        (offset, item_id) for offset in range(200, 330, 7) for item_id in (1, 7)
    ]
    expected += [(1, 2), (2, 3), (3, 40), (4, None), (5, 4), (None, 5)]
    assert Counter((row.doc_id, row.item_id) for row in leaks) == Counter(expected)
    overlaps = {
        row.item_id: (row.question_overlap, row.answer_overlap) for row in leaks
    }
    assert (overlaps[4], overlaps[7]) == ((1.0, 1.0), (1.0, 0.0))


def test_detects_verbatim_excerpts_regardless_of_item_length(spark):
    # The benchmark items and the documents that quote them are synthetic.
    short_words = generate_text(1, 59).split()
    long_words = generate_text(2, 300).split()
    items = [
        (1, " ".join(short_words[:50]), " ".join(short_words[50:])),
        (2, " ".join(long_words[:280]), " ".join(long_words[280:])),
    ]
    excerpts = {start: long_words[start : start + 13] for start in range(288)} | {
        300: long_words[60:230],
        301: short_words[10:45],
    }
    excerpts |= {
        400: long_words[100:112],
        401: short_words[-7:] + long_words[:7],
        402: long_words[-7:] + short_words[:7],
    }
    rows = [
        (doc_id, f"{'before ' * doc_id}{' '.join(excerpt)} after")
        for doc_id, excerpt in excerpts.items()
    ]
    rows += [
        (403, " ".join(long_words[:7])),
        (404, " ".join(long_words[7:14])),
        (405, ""),
        (302, " ".join(short_words[:13])),
    ]
    leaks = find_leaks(
        table(spark, rows), table(spark, items, BENCHMARK_SCHEMA)
    ).collect()
    assert len(leaks) == 291
    assert {row.doc_id: row.item_id for row in leaks} == dict.fromkeys(
        range(288), 2
    ) | {300: 2, 301: 1, 302: 1}
    assert all(0 < row.bm25_share <= 1 for row in leaks)


def test_scores_are_independent_of_index_sharding(spark):
    # The benchmark items and their edited copies are synthetic.
    items = [
        (i, generate_text(i, 20 + 9 * i), generate_text(100 + i, 6)) for i in range(12)
    ]
    docs = table(
        spark,
        [
            (item_id, replace_words(f"{question} {answer}", 2, item_id))
            for item_id, question, answer in items
        ],
    )
    unsharded_leaks, sharded_leaks = (
        sorted(
            find_leaks(
                docs, table(spark, items, BENCHMARK_SCHEMA), max_index_bytes=size
            ).collect()
        )
        for size in (2**20, 2000)
    )
    assert len(unsharded_leaks) == 12 and all(
        row.bm25_share < 1 for row in unsharded_leaks[:4]
    )
    assert sharded_leaks == unsharded_leaks


def test_drop_contaminated_preserves_clean_rows(spark):
    item_text = generate_text(1, 20)
    rows = [
        (1, item_text, "x"),
        (1, "clean", "x"),
        (None, item_text, None),
        (None, "clean", None),
        *[(2, None, "y")] * 2,
    ]
    docs = table(spark, rows, "doc_id long, text string, leaked_id string")
    clean_rows = drop_contaminated(
        docs, table(spark, [(1, item_text, "")], BENCHMARK_SCHEMA)
    ).collect()
    assert Counter(map(tuple, clean_rows)) == Counter(
        row for row in rows if row[1] != item_text
    )


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            table(spark, [(1, "any")]), table(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert (
        find_leaks(
            table(spark, []),
            table(spark, [(1, generate_text(1, 20), "")], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )


def test_splits_text_into_question_and_answer(spark):
    rows = [
        (1, "Who? Where? Here. Now."),
        (2, "One. Two.\nThree."),
        (3, "Just one."),
        (4, None),
    ]
    assert sorted(
        map(
            tuple,
            split_question_answer(
                table(spark, rows, "item_id long, text string")
            ).collect(),
        )
    ) == [
        (1, "Who? Where?", " Here. Now."),
        (2, "One. Two.", "\nThree."),
        (3, "Just one.", ""),
        (4, "", ""),
    ]


def test_query_flags_documents_with_13_gram_overlap(spark, medium_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return {tuple(words[i : i + 13]) for i in range(len(words) - 12)}

    corpus = CorpusFolder(spark, medium_dir)
    benchmark_ngrams = set().union(
        *(extract_ngrams(row.text) for row in corpus.benchmark().collect())
    )
    expected = {
        row.doc_id: bool(extract_ngrams(row.text) & benchmark_ngrams)
        for row in corpus.documents().collect()
    }
    flags_df = queries.benchmark_contamination(spark, medium_dir).select(
        "doc_id", "contaminated"
    )
    assert dict(flags_df.collect()) == expected
