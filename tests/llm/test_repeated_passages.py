import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from duebook.llm import queries
from duebook.llm.repeated_passages import remove_repeated_passages
from duebook.llm.suffix_array import build_suffix_arrays
from duebook.llm.tables import CorpusFolder
from tests.llm.corpus import collect_by_id, replace_words, generate_text, table


def brute_force_passage_dedup(
    rows: list[tuple], window: int
) -> dict[int, tuple[list, bytes]]:
    seen, expected = set(), {}
    for doc_id, text in sorted(rows):
        content = (text or "").encode()
        duplicate_mask = bytearray(len(content))
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(content[start : start + window])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        expected[doc_id] = spans, bytes(
            byte
            for byte, is_duplicate in zip(content, duplicate_mask, strict=True)
            if not is_duplicate
        )
    return expected


def run_passage_dedup(
    spark, rows: list[tuple], window: int
) -> dict[int, tuple[list, bytes]]:
    cleaned_rows = remove_repeated_passages(table(spark, rows), window).collect()
    return {
        row.doc_id: ([tuple(span) for span in row.removed_spans], bytes(row.kept_bytes))
        for row in cleaned_rows
    }


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.binary(max_size=40) | st.text("ab", max_size=60).map(str.encode),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_equal_sorted_suffixes(texts):
    expected, offset = [], 0
    for text in texts:
        expected += [
            offset + start
            for _, start in sorted((text[start:], start) for start in range(len(text)))
        ]
        offset += len(text)
    data = np.frombuffer(b"".join(texts), np.uint8)
    assert (
        build_suffix_arrays(data, np.array([len(text) for text in texts])).tolist()
        == expected
    )


def test_duplicates_shared_passages_and_periodic_texts_match_brute_force(
    spark, as_if_large
):
    passage = generate_text(1, 60)
    base_text = generate_text(2, 300)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 30)} {passage} {generate_text(-doc_id - 500, 9)}",
        )
        for doc_id in range(100, 300)
    ]
    rows += [
        (doc_id, replace_words(base_text, 4, doc_id)) for doc_id in range(300, 360)
    ]
    rows += [(doc_id, base_text) for doc_id in range(360, 400)]
    rows += [
        (-5, "a" * 1000),
        (1, "ab" * 400),
        (2, None),
        (3, ""),
        (4, "a" * 99),
        (5, "a" * 100),
        (6, "é€" * 90),
    ]
    rows += [
        (
            7,
            f"{generate_text(7, 60_000)} {base_text} {generate_text(8, 60_000)} {generate_text(7, 50_000)}",
        )
    ]
    assert run_passage_dedup(spark, rows, 100) == brute_force_passage_dedup(rows, 100)


@pytest.mark.parametrize("window", [1, 12])
def test_binary_alphabet_texts_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices("ab", k=rng.randrange(60))))
        for doc_id in range(80)
    ]
    assert run_passage_dedup(spark, rows, window) == brute_force_passage_dedup(
        rows, window
    )


def test_handles_edge_case_ids_duplicate_rows_column_collisions_and_split_characters(
    spark,
):
    text = generate_text(1, 50)
    shared_passage = generate_text(2, 50)
    rows = [
        (1, text),
        (1, text),
        (None, text),
        (2, text),
        (3, f"é{shared_passage}"),
        (4, f"©{shared_passage}"),
    ]
    rows += [(5, f"x{generate_text(3, 50)}"), (5, f"y{generate_text(3, 50)}")]
    schema = "doc_id long, text string, variant string, kept_text string"
    docs = table(spark, [(*row, "kept", "old") for row in rows], schema)
    cleaned_rows = remove_repeated_passages(docs).collect()
    texts_by_id = {
        doc_id: sorted(row.kept_text for row in cleaned_rows if row.doc_id == doc_id)
        for doc_id, _ in rows
    }
    assert (texts_by_id[1], texts_by_id[None], texts_by_id[2]) == (
        [text, text],
        [text],
        [""],
    )
    # Both leading characters end in the UTF-8 byte 0xA9, so the removed span starts mid-character in document 4.
    assert [
        (bytes(row.kept_bytes), row.kept_text)
        for row in cleaned_rows
        if row.doc_id == 4
    ] == [(b"\xc2", "")]
    assert sorted(map(len, texts_by_id[5])) == [1, 1 + len(generate_text(3, 50))]
    assert {row.variant for row in cleaned_rows} == {"kept"}


def test_empty_table(spark):
    assert remove_repeated_passages(table(spark, [])).count() == 0


def test_query_digests_match_brute_force(spark, small_dir):
    rows = [
        tuple(row)
        for row in CorpusFolder(spark, small_dir)
        .documents()
        .select("doc_id", "text")
        .collect()
    ]
    result = collect_by_id(queries.repeated_passages(spark, small_dir))
    for doc_id, (spans, kept_bytes) in brute_force_passage_dedup(rows, 100).items():
        row = result[doc_id]
        assert (row.n_spans, row.n_bytes - row.n_removed) == (
            len(spans),
            len(kept_bytes),
        )
        assert row.kept_sha256 == hashlib.sha256(kept_bytes).hexdigest()
