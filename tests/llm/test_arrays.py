import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from signalflow.llm import arrays
from signalflow.llm.packed import pack, unpack

TEXTS = st.lists(st.none() | st.text("aAé🙂\0 \t\n\xa0", max_size=40), min_size=1)


@settings(database=None, deadline=None)
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = [(text or "").encode().lower().split() for text in texts]
    result = arrays.split_words(pa.array(["skipped", *texts], pa.string())[1:])
    words = [word for tokens in tokenized for word in tokens]
    assert result.per_text.tolist() == list(map(len, tokenized))
    assert len(set(zip(words, result.hashes, strict=True))) == len(set(words))
    assert len(set(result.hashes)) == len(set(words))


def test_chunks_cover_all_texts_without_splitting_any(monkeypatch):
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 200)
    texts = pa.array(["a", None, "b" * 1000, "", "c", "d", "e"])
    assert list(arrays.text_chunks(texts)) == [slice(0, 3), slice(3, 4), slice(4, 7)]
    assert list(arrays.text_chunks(texts[:0])) == []


@pytest.mark.parametrize(
    ("size", "shards"), [(0, 3), (2000, 1), (2000, 30), (2000, 10**7)]
)
def test_pack_unpack_round_trips_for_any_block_size(size, shards):
    bit_shifts = np.arange(size, dtype=np.uint64) % np.uint64(64)
    records = arrays.splitmix64(np.arange(3 * size)).reshape(3, size) >> bit_shifts
    blocks = pa.concat_tables(
        [pack(records, records[0], shards), pack(records, bit_shifts, 5, tag=1)]
    )
    assert sorted(unpack(blocks, 3).T.tolist()) == sorted(records.T.tolist())
    keys_per_block = [set(unpack(blocks[i : i + 1], 3)[0]) for i in range(len(blocks))]
    assert sum(map(len, keys_per_block)) == len(set(records[0]))
