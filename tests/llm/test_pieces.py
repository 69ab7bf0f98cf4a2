"""Tokens against the library itself, over texts made up of odd parts."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from orderwash.llm import pieces

PARTS = ["a", "b", "the", "ing", " ", "  ", "▁", "\n", "\t", "\x00", "é", "中", "国文", "😀", "<s>", "</s>", "<0x0A>", "12", "​", "é", "'s"]


@pytest.fixture(scope="module")
def model():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizers")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_texts_are_encoded_and_decoded_as_by_the_library(spark, model):
    draw = random.Random(4)
    texts = {i: "".join(draw.choices(PARTS, k=draw.randint(0, 30))) for i in range(400)} | {400: None, 401: "ab中" * 30_000, 402: ""}
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()] + [(1, "again", "x", "y")],
                                 "doc_id long, text string, tokens string, id string")
    library = SentencePieceProcessor(model_file=model)
    got = pieces.decode(pieces.encode(rows, model, check=False), model).collect()
    assert len(got) == 404
    for r in got:
        wanted = library.encode(texts[r.doc_id] or "", add_bos=True, add_eos=True)
        if r.doc_id != 1:
            assert np.frombuffer(r.tokens, "<u4").tolist() == wanted and r.text == library.decode(wanted)
    assert pieces.encode(rows.limit(0), model).count() == 0


def test_long_words_merge_as_short_ones_do(model):
    encoder = pieces.PieceEncoder(SentencePieceProcessor(model_file=model))
    draw = random.Random(5)
    words = list({"".join(draw.choices("aehintorsu中é\n▁", k=draw.randint(1, pieces.SHORT))) for _ in range(3000)})
    assert encoder._merged_together(words) == [encoder._merged(word) for word in words]
