import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimcheck.llm import token_records as records

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
SPACED = ["a  b", " a", "a ", "a \n b", "a\n\n b", "a   b", "\n \n", "it's  ok   x", "x   y", "a\t b", "", " ", "a\u0085 \u0085b", "<|endoftext|> x"]


@pytest.fixture(scope="module")
def tokenizer():
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_units_give_the_same_ids_as_whole_texts(tokenizer, odd_rows):
    import pyarrow as pa

    texts = SPACED + [r[1] for r in odd_rows]
    found = records.UnitEncoder(VOCABULARY).encode(pa.array(texts))
    assert [list(ids) for ids in found] == [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_round_trip_in_order_with_global_starts(spark, odd_docs, odd_rows, tokenizer):
    found = sorted(records.write_and_index(odd_docs, VOCABULARY).collect(), key=lambda r: r["start"])
    rows = sorted(odd_rows, key=lambda r: (r[0] is not None, r[0] or 0))
    start = 0
    for got, (doc_id, text, *_) in zip(found, rows, strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (got["doc_id"], got["start"], got["n_tokens"], got["ids_crc32"]) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_records_can_be_read_by_offset_and_damage_is_found():
    first, second = (records.frame(i, np.array([5, 70_000, i]), wide=True) + b"\n" for i in (1, 2))
    doc_id, ids, end = records.read_record(first + second, len(first))
    assert (doc_id, list(ids), end) == (2, [5, 70_000, 2], len(first + second))
    for damaged in (3, len(first) - 8):
        data = bytearray(first)
        data[damaged] ^= 1
        with pytest.raises(ValueError, match="damaged"):
            records.read_record(bytes(data))


def test_texts_of_one_batch_are_encoded_in_small_slices():
    import pyarrow as pa

    texts = ["lorem ipsum " * 50_000] * 8
    batch = pa.record_batch({"doc_id": range(8), "text": texts})
    parts = [part.column("record") for part in records.encode_records([batch], records.UnitEncoder(VOCABULARY), end_id=0)]
    assert max(len(part) * len(texts[0]) for part in parts) <= 2_000_000
    assert [records.read_record(r.as_py() + b"\n")[0] for part in parts for r in part] == list(range(8))


def test_empty_table(no_docs):
    assert records.write_and_index(no_docs, VOCABULARY).count() == 0


def test_units_met_before_are_found_again_and_rare_ones_forgotten(tokenizer, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(records, "MOST_UNITS", 40)
    encoder = records.UnitEncoder(VOCABULARY)
    for start in (0, 30, 0, 60, 10):
        texts = [" ".join(f"unit{k} the\n{k} Ġ{k}　x Ġ" for k in range(start, start + 30)), "the end"]
        found = encoder.encode(pa.array(texts))
        assert [list(ids) for ids in found] == [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert len(encoder.units) <= 40 and len(encoder.keys) == len(encoder.units)


def test_new_units_are_encoded_together_and_known_ones_not_again(monkeypatch):
    import pyarrow as pa

    encoder, encoded = records.UnitEncoder(VOCABULARY), []
    whole = encoder._encode_whole
    monkeypatch.setattr(encoder, "_encode_whole", lambda texts: encoded.extend(texts) or whole(texts))
    text = " ".join(f"unit{k}" for k in range(900))
    encoder.encode(pa.array([text]))
    assert len(encoded) == 2
    encoder.encode(pa.array([text]))
    assert encoded[2:] == ["unit0"]
