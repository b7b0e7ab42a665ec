import os
from collections import defaultdict

import numpy as np
import pytest

from chirpflow.llm.packing import WordTokenizer, hilbert_key, pack_along_curve, tail_lengths


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "word_bpe_49k.json")


ODD_TEXTS = ["", None, "one", "Don't STOP,now 123 ½ ﬁ é é ́x", "a\x1cb\x85c　d\xa0e",
             "x<|endoftext|>y <|startoftext|> z<|", "word " * 9000, "日本語 текст 🙂🙂", "ΑΣ ΣΑΣ İ Éa, é. ßtraße. , ., a.. DŽ ªº ĿL ŉ ǅ"]


def test_word_by_word_ids_equal_whole_text_ids(vocabulary):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(vocabulary)
    for text in ODD_TEXTS:
        assert (WordTokenizer(vocabulary).ids(text or "").tolist()
                == whole.encode(text or "", add_special_tokens=False).ids), text


def test_pieces_rebuild_every_document_and_fill_sequences(make_docs, vocabulary):
    from tokenizers import Tokenizer
    whole = Tokenizer.from_file(vocabulary)
    pieces = pack_along_curve(make_docs(ODD_TEXTS + ["same text"] * 40), vocabulary,
                              length=128).collect()
    docs, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        docs[p.doc_id].append(p)
        sequences[p.sequence_id].append(p)
        assert len(p.token_ids) == 4 * p.length
    for i, text in enumerate(ODD_TEXTS + ["same text"] * 40):
        own = sorted(docs[i], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(bytes(p.token_ids) for p in own), "<u4").tolist()
        assert ids == whole.encode(text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in sequences.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0] + [p.length for p in own])[:-1].tolist()
        assert sum(p.length for p in own) <= 128


def test_empty_table(make_docs, vocabulary):
    assert pack_along_curve(make_docs([]), vocabulary).count() == 0


def test_neighbouring_keys_are_neighbouring_cells():
    side = np.arange(8)
    cells = np.stack(np.meshgrid(side, side, side), -1).reshape(-1, 3)
    keys = hilbert_key(cells, bits=3)
    assert sorted(keys) == list(range(512))
    steps = np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1)
    assert (steps == 1).all()


def test_tail_is_cut_into_powers_of_two():
    assert tail_lengths(0) == []
    assert tail_lengths(1024 + 256 + 70) == [1024, 256, 64, 6]
    assert tail_lengths(63) == [63]
