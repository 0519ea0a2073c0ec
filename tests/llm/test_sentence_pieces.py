"""Tests that encoding and decoding match the sentencepiece library."""

import os
import random

import pyarrow as pa
import pytest
import sentencepiece

from slatewright.llm.queries import PIECE_MODEL_FILE, load_piece_model
from slatewright.llm.sentence_pieces import decode_ids, encode_texts
from tests.llm.samples import collect_by_id, make_documents_df


@pytest.fixture(scope="module")
def model():
    return load_piece_model()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL_FILE)
    )


def test_random_pieces_and_special_characters_match_library(model, library):
    rng = random.Random(0)
    pieces = [library.id_to_piece(i).replace("▁", " ") for i in range(len(library))]
    edge_cases = [
        " ",
        "   ",
        " " * 17,
        "▁",
        "\n",
        "\r\n",
        "\t",
        "\0",
        "﻿",
        "�",
        " ",
        "é",
        "🧬",
        "龘",
        "7",
    ]
    texts = [
        "".join(
            rng.choice(rng.choice([pieces, pieces, edge_cases])) for _ in range(n % 30)
        )
        for n in range(4_000)
    ]
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == library.encode(texts, add_eos=True)
    assert model.decode(ids).to_pylist() == library.decode(ids.to_pylist())


@pytest.mark.parametrize("length", [511, 513, 20_000])
def test_long_words_with_tied_merge_pairs_match_library(model, library, length):
    letters = "".join(random.Random(length).choices("etaoinsr龘", k=length))
    texts = [
        letters,
        *((unit * length)[:length] for unit in (" ", "a", "=", "ab", "-", "\r", "🧬")),
    ]
    assert model.encode(pa.array(texts)).to_pylist() == library.encode(
        texts, add_eos=True
    )


def test_decoding_arbitrary_id_sequences_matches_library(model, library):
    rng = random.Random(1)
    id_pools = [
        range(3),
        range(3, 259),
        range(259, 300),
        range(len(library)),
        library.encode(" é🧬"),
    ]
    id_sequences = [
        [rng.choice(rng.choice(id_pools)) for _ in range(1 + n % 8)]
        for n in range(1_500)
    ]
    assert [
        model.decode(pa.array([ids]))[0].as_py() for ids in id_sequences
    ] == library.decode(id_sequences)
    assert model.decode(pa.array([None, [], [None, -1, 10**6]])).to_pylist() == [
        "",
        "",
        "",
    ]


def test_round_trip_in_spark(spark, model):
    texts = [None, "", " ", "Twice.", "Twice.", "A  long text, über alles. " * 80_000]
    actual = collect_by_id(
        decode_ids(encode_texts(make_documents_df(spark, texts), model), model),
        "ids",
        "decoded",
    )
    assert actual[0] == actual[1] == ([model.end_id], "") and actual[3] == actual[4]
    assert [actual[i][1] for i in range(1, len(texts))] == texts[1:]
