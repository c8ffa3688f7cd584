"""Encoding words by few lookups, and decoding many texts at once."""

import os

import pyarrow as pa
import pytest

from paysift.llm.pieces import BLANK, PieceTransducer


@pytest.fixture(scope="module")
def transducer():
    pytest.importorskip("sentencepiece")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return PieceTransducer(f.read())


class Counted(dict):
    lookups = 0

    def get(self, *args):
        self.lookups += 1
        return super().get(*args)


def test_a_word_takes_fewer_than_two_lookups_a_character(transducer, monkeypatch):
    # Made-up words that no vocabulary holds as a whole.
    words = [BLANK + w for w in "erentationing thouingly oftionnten wherandst ndenineshould".split()]
    units = Counted(transducer.units)
    monkeypatch.setattr(transducer, "units", units)
    for word in words:
        transducer.shortest_path(word)
    assert 0 < units.lookups < 2 * sum(map(len, words))


def test_all_lists_decode_as_each_alone(transducer):
    texts = ["two words", "", " blanks  around ", "漢字 and 😀", "last"]
    lists = pa.array([*[transducer.encode(t).tolist() for t in texts], None], pa.list_(pa.int32()))
    assert transducer.decode_all(lists) == [*texts, ""]
    assert transducer.decode_all(lists.slice(2, 2)) == texts[2:4]
    assert [transducer.decode(transducer.encode(t)) for t in texts] == texts
