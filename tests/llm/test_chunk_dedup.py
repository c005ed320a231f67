"""Tests for content-defined chunking and cross-document passage deduplication."""

import random
from collections import defaultdict

import numpy as np

from spendscape.llm import chunk_dedup, queries
from spendscape.llm.chunk_dedup import (
    chunk_texts,
    gear_hashes,
    remove_repeated_passages,
)
from tests.llm.corpus import (
    collect_by_id,
    collect_and_check_passthrough,
    edge_case_rows,
    make_text,
    make_texts_df,
    with_passthrough_columns,
)


def collect_chunks(spark, texts):
    rows = collect_by_id(
        make_texts_df(spark, texts).select("doc_id", chunk_texts().alias("chunks"))
    )
    return [rows[n]["chunks"] for n in range(len(texts))]


def test_gear_hashes_match_reference_rolling_hash():
    data = np.frombuffer(random.Random(8).randbytes(200), np.uint8)
    state = 0
    expected = []
    for byte in data:
        state = ((state << 1) + int(chunk_dedup._GEAR_TABLE[byte])) % 2**16
        expected.append(state)
    assert list(gear_hashes(data)) == expected


def test_chunks_reconstruct_text_and_digests_identify_content(spark):
    texts = [row[1] for row in edge_case_rows()]
    text_by_digest = {}
    for text, chunks in zip(texts, collect_chunks(spark, texts)):
        pieces = [text[chunk["start"] : chunk["end"]] for chunk in chunks]
        assert "".join(pieces) == (text or "") and all(pieces)
        assert all(
            text_by_digest.setdefault(c["digest"], p) == p
            for c, p in zip(chunks, pieces)
        )
    assert len(set(text_by_digest.values())) == len(text_by_digest)


def test_insertion_changes_only_nearby_chunks(spark):
    cjk_text = "".join(
        map(chr, random.Random(9).choices(range(0x4E00, 0x5000), k=2_000))
    )
    texts = [make_text(20, 600), cjk_text]
    chunks = collect_chunks(
        spark, texts + [text[:1_000] + "NEW" + text[1_000:] for text in texts]
    )
    digests = [{chunk["digest"] for chunk in row} for row in chunks]
    for before, after in zip(digests[:2], digests[2:]):
        assert len(before) > 80 and 1 <= len(before - after) <= 4


def test_keeps_fifty_word_passages_only_in_first_document(spark):
    passages = [make_text(1_000 + n, 50) for n in range(150)]
    short_phrase = make_text(30, 9)
    affixes = [
        (make_text(2_000 + n, 20 + n % 7), make_text(3_000 + n, 20, "south"))
        for n in range(600)
    ]
    # The last passage appears in a third of all documents; the last 100 share only a short phrase.
    shared_texts = [*passages, *passages, *[passages[-1]] * 200, *[short_phrase] * 100]
    texts = [
        f"{prefix} {body} {suffix}"
        for (prefix, suffix), body in zip(affixes, shared_texts)
    ]
    rows = collect_by_id(remove_repeated_passages(make_texts_df(spark, texts)))
    for n, (prefix, suffix) in enumerate(affixes):
        row = rows[n]
        assert len(row["shared_spans"]) == (n < 500)
        if 150 <= n < 500:
            ((start, end),) = (span.values() for span in row["removed_spans"])
            assert row["text"] == texts[n][:start] + texts[n][end:]
            assert len(prefix) - 10 <= start and end <= len(texts[n]) - len(suffix) + 10
        else:
            assert (row["text"], row["removed_spans"]) == (texts[n], [])


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = collect_and_check_passthrough(
        remove_repeated_passages(with_passthrough_columns(odd_docs, "shared_spans"))
    )
    expected = [
        (doc_id, "" if doc_id == 7 else text) for doc_id, text, *_ in edge_case_rows()
    ]
    assert sorted(((r["doc_id"], r["text"]) for r in rows), key=repr) == sorted(
        expected, key=repr
    )
    assert sorted(row["doc_id"] for row in rows if row["shared_spans"]) == [6, 7]
    assert remove_repeated_passages(no_docs).collect() == []


def test_query_flags_only_long_duplicate_passages(spark, corpus_dir, corpus):
    def docs_sharing_ngram(ngram_size):
        doc_ids_by_ngram = defaultdict(set)
        for doc_id, row in corpus.items():
            words = row["text"].split()
            for start in range(len(words) - ngram_size + 1):
                doc_ids_by_ngram[hash(tuple(words[start : start + ngram_size]))].add(
                    doc_id
                )
        return set().union(*(ids for ids in doc_ids_by_ngram.values() if len(ids) > 1))

    result = collect_by_id(queries.deduplicated_passages(spark, corpus_dir))
    assert result.keys() == corpus.keys()
    assert (
        docs_sharing_ngram(50)
        <= {i for i, row in result.items() if row["has_repeat"]}
        <= docs_sharing_ngram(8)
    )
    for doc_id, row in result.items():
        assert len(row["text"]) + row["removed_chars"] == len(corpus[doc_id]["text"])


def test_deduplicates_repeated_word_or_line_runs_of_different_lengths(spark):
    units = ["Der ", "go on\n", "ab", "日本"]
    originals = [
        f"{make_text(n, 20)} {unit * 98}{make_text(10 + n, 20)}"
        for n, unit in enumerate(units)
    ]
    duplicates = [
        f"{make_text(20 + n, 9)} {unit * 88}{make_text(30 + n, 9)}"
        for n, unit in enumerate(units)
    ]
    rows = collect_by_id(
        remove_repeated_passages(make_texts_df(spark, originals + duplicates))
    )
    for n, unit in enumerate(units):
        assert rows[n]["shared_spans"] and rows[n]["text"] == originals[n]
        assert unit * 30 not in rows[len(units) + n]["text"]


def test_fully_removes_duplicate_passages_of_short_words(spark):
    rng = random.Random(11)
    passages = [
        " ".join(str(rng.randrange(limit)) for _ in range(num_words))
        for limit in (10, 100, 1_000)
        for num_words in (29, 30, 51) * 10
    ]
    texts = [f"{tag}{n} {p} {n}{tag}" for tag in "ab" for n, p in enumerate(passages)]
    rows = collect_by_id(remove_repeated_passages(make_texts_df(spark, texts)))
    for n, passage in enumerate(passages):
        remaining_text = passage if len(passage.split()) < 30 else ""
        assert rows[n]["text"] == texts[n]
        assert rows[len(passages) + n]["text"] == f"b{n} {remaining_text} {n}b"


def test_fully_removes_duplicate_passages_without_spaces(spark):
    def make_cjk_text(seed, length):
        return "".join(
            map(chr, random.Random(seed).choices(range(0x4E00, 0x9000), k=length))
        )

    passages = [make_cjk_text(length, length) for length in (119, 120, 500)]
    affixes = [(make_cjk_text(n, 50), make_cjk_text(10 + n, 50)) for n in range(6)]
    texts = [
        prefix + body + suffix for (prefix, suffix), body in zip(affixes, passages * 2)
    ]
    rows = collect_by_id(remove_repeated_passages(make_texts_df(spark, texts)))
    assert [rows[n]["text"] for n in range(6)] == [
        *texts[:4],
        *map("".join, affixes[4:]),
    ]


def test_spans_match_brute_force_for_partially_overlapping_passages(spark):
    rng = random.Random(12)
    sources = [
        make_text(40, 150).split(),
        make_text(41, 150, "east").split(),
        ["go", "on"] * 75,
    ]
    sources += [rng.choices("0123456789", k=150), ["Der"] * 150]

    def sample_excerpt():
        start = rng.randrange(90)
        return rng.choice(sources)[start : start + rng.randint(5, 60)]

    documents = [
        sample_excerpt() + sample_excerpt() + sample_excerpt() for _ in range(80)
    ]
    occurrences_by_passage = defaultdict(list)
    for n, words in enumerate(documents):
        for first_word in range(len(words)):
            start = sum(len(word) + 1 for word in words[:first_word])
            for num_words in range(1, min(30, len(words) - first_word) + 1):
                passage = " ".join(words[first_word : first_word + num_words])
                if num_words == 30 or len(passage) >= 120:
                    occurrences_by_passage[passage].append(
                        (n, range(start, start + len(passage)))
                    )
    expected = defaultdict(set)
    for occurrences in occurrences_by_passage.values():
        for n, span in occurrences:
            expected[n, "shared_spans"].update(
                span if occurrences[0][0] < occurrences[-1][0] else ()
            )
            expected[n, "removed_spans"].update(span if occurrences[0][0] < n else ())

    rows = collect_by_id(
        remove_repeated_passages(make_texts_df(spark, list(map(" ".join, documents))))
    )
    for n, row in rows.items():
        for span_col in ("shared_spans", "removed_spans"):
            covered = [
                pos
                for span in row[span_col]
                for pos in range(span["start"], span["end"])
            ]
            assert covered == sorted(expected[n, span_col])
