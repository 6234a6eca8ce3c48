"""Word probabilities against a plain sum over all segmentations."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from cellarflow.llm.language_id import VOCABULARY, LanguageModel, _pieces
from cellarflow.llm.tokens import vocabulary_path
from cellarflow.llm.words import split_words


def test_scores_sum_over_all_segmentations():
    """Pieces of more than 10 bytes, pieces anywhere in a long word, and letters that the vocabulary has only as bytes."""
    path = vocabulary_path(name=VOCABULARY)
    model = SentencePieceProcessor(model_file=path)
    spelled = {bytes([i]) for i in range(256)}
    spelled |= {model.id_to_piece(i).replace("▁", " ").lower().encode() for i in range(model.get_piece_size()) if not model.is_control(i) and not model.is_byte(i)}
    longest = max(map(len, spelled))
    assert len(spelled) == len(_pieces(path)[0]) and longest == _pieces(path)[3] > 10
    rng = np.random.default_rng(3)
    chances = rng.dirichlet(np.ones(len(spelled)), 2).T
    number = {piece: i for i, piece in enumerate(sorted(spelled))}
    words = ["a", "international", "x" * 45 + "international" * 4, "እንኳን", "中文" * 20, "straße", "response" * 60]
    got = LanguageModel(["a", "b"], chances, path).word_scores(split_words(pa.array(words)), np.arange(len(words)))
    for word, own in zip(words, got):
        data = b" " + word.encode()
        logs = np.full((len(data) + 1, 2), -np.inf)
        logs[0] = 0
        for end in range(1, len(data) + 1):
            ways = [logs[a] + np.log(chances[number[data[a:end]]]) for a in range(max(0, end - longest), end) if data[a:end] in number]
            logs[end] = np.logaddexp.reduce(ways)
        assert own == pytest.approx(logs[-1], rel=1e-9)
