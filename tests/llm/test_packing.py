import struct
import zlib
from collections import defaultdict
from itertools import pairwise, product

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from daybook.llm import packing, queries
from daybook.llm.hilbert import hilbert_keys
from daybook.llm.packing import Vocabulary, assemble_sequences, pack_documents
from daybook.workspace import materialize
from tests.helpers import to_multiset, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    generate_text,
    create_documents_df_from_texts,
    with_conflicting_columns,
)


def make_encoder(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary.path.removeprefix("file:"))
    eos_id = vocabulary.end_id
    return lambda text: (
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    )


def assert_contiguous(pieces, sequence_length):
    global_offset = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(
            global_offset, sequence_length
        )
        assert 0 < piece.length <= sequence_length - piece.offset
        global_offset += piece.length


def test_corpus_pieces_cover_every_token_once(spark, corpus_dir, corpus_texts):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    encode = make_encoder(queries.VOCABULARY)
    assert_contiguous(pieces, 2048)
    tokens_by_doc = {doc_id: encode(text) for doc_id, text in corpus_texts.items()}
    covered_counts = dict.fromkeys(tokens_by_doc, 0)
    for piece in sorted(pieces):
        ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            covered_counts[piece.doc_id],
            len(ids),
        )
        piece_tokens = ids[piece.start : piece.start + piece.length]
        assert piece.ids_crc32 == zlib.crc32(
            struct.pack(f"<{piece.length}I", *piece_tokens)
        )
        covered_counts[piece.doc_id] += piece.length
    assert covered_counts == {doc_id: len(ids) for doc_id, ids in tokens_by_doc.items()}


@pytest.mark.parametrize(
    "vocabulary", [queries.VOCABULARY, Vocabulary("byte_bpe_50k.json", 50256)]
)
def test_edge_case_rows_round_trip_through_packing(odd_docs, vocabulary):
    docs = with_conflicting_columns(odd_docs, "ids", "position", "start")
    pieces = pack_documents(docs, vocabulary, 500).collect()
    reconstructed = defaultdict(tuple)
    assert_contiguous(pieces, 500)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        reconstructed[piece.doc_id, piece.position] += tuple(piece.ids)
    encode = make_encoder(vocabulary)
    expected = to_multiset((row[0], encode(row[1])) for row in EDGE_CASE_ROWS)
    assert (
        to_multiset((doc_id, ids) for (doc_id, _), ids in reconstructed.items())
        == expected
    )


@pytest.mark.parametrize(
    "largest, end, id_bytes", [(65535, 1, 2), (65536, 1, 4), (9, 65536, 4), (9, -1, 4)]
)
def test_token_id_byte_width_depends_on_id_range(
    spark, tmp_path, monkeypatch, largest, end, id_bytes
):
    tokenizer = Tokenizer(
        models.WordLevel({f"w{n}": n for n in range(largest + 1)}, "w0")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.save(str(tmp_path / "words.json"))
    materialized = {}
    monkeypatch.setattr(
        packing,
        "materialize",
        lambda df, name: materialized.setdefault(name, materialize(df, name)),
    )
    vocabulary = Vocabulary(
        "words.json", end, word_by_word=True, folder=tmp_path.as_uri()
    )
    pieces_df = pack_documents(
        create_documents_df_from_texts(spark, [f"w2 w{largest} w3 w{largest}"]),
        vocabulary,
        3,
    )
    assert [piece.ids for piece in sorted(pieces_df.collect())] == [
        [2, largest, 3],
        [largest, end],
    ]
    assert len(materialized["tokens"].first().ids) == 5 * id_bytes


def test_repeated_documents_are_packed_in_later_epochs(spark, small_tasks):
    rows = [(n, generate_text(n, 5), "en", "a", 0) for n in (1, 2, 3, 1, 2, *[1] * 40)]
    first_pieces_df = pack_documents(
        create_documents_df(spark, rows), queries.VOCABULARY
    ).filter("start = 0")
    order = [
        doc_id
        for _, doc_id in sorted(collect_rows(first_pieces_df, "position", "doc_id"))
    ]
    assert (sorted(order[:3]), sorted(order[3:5]), order[5:]) == (
        [1, 2, 3],
        [1, 2],
        [1] * 40,
    )


def test_handles_empty_input(no_docs):
    assert pack_documents(no_docs, queries.VOCABULARY).collect() == []


def test_similar_documents_are_adjacent_regardless_of_partitioning(spark):
    docs = create_documents_df_from_texts(
        spark,
        [f"{generate_text(n % 10, 300)} {generate_text(n, 3)}" for n in range(200)],
    )
    order, repartitioned_order = (
        collect_rows(
            pack_documents(df, queries.VOCABULARY).filter("start = 0"),
            "position",
            "doc_id",
        )
        for df in (docs, docs.repartition(3))
    )
    assert order == repartitioned_order
    assert sum(a % 10 == b % 10 for (_, a), (_, b) in pairwise(sorted(order))) > 160


@pytest.mark.parametrize(
    "texts, last", [(11, [1, 1, 1, 0, 0, 0, 0, 0]), (12, [1, 1, 1, 1])]
)
def test_pads_last_sequence_unless_length_is_power_of_two(spark, texts, last):
    pieces_df = pack_documents(
        create_documents_df_from_texts(spark, [""] * texts), queries.VOCABULARY, 8
    )
    first, second = sorted(assemble_sequences(pieces_df, 8, pad_id=0).collect())
    assert (first.doc_ids, second.ids) == (list(range(8)), last)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 4), (3, 3), (4, 3)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[keys.argsort()], axis=0)).sum(axis=1) == 1).all()
