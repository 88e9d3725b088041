from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import tokenizing
from forecourt.llm.queries import CHAT_TOKENIZER, PACKING_TOKENIZER
from forecourt.llm.tokenizing import (
    Decoder,
    Encoder,
    load_task_tokenizer,
    resolve_tokenizer_path,
)

WHITESPACE_CHARS = [chr(code) for code in range(0x3001) if chr(code).isspace()]
SNIPPETS = [
    *" \n\xa0",
    "word",
    "A",
    "'s",
    "'",
    "12",
    *".,!?",
    "é",
    "я",
    "の",
    "\0",
    "\U0001f697",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(SNIPPETS) | st.sampled_from(SNIPPETS + WHITESPACE_CHARS)
    ).map("".join),
    min_size=1,
)


def read_tokenizer_definition(name):
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@pytest.fixture(scope="module", params=[CHAT_TOKENIZER, PACKING_TOKENIZER])
def codecs(request):
    definition = read_tokenizer_definition(request.param)
    return Encoder(definition), Decoder(definition), load_task_tokenizer(definition)


@given(TEXTS)
@settings(deadline=None, max_examples=500)
def test_cached_word_encoding_matches_full_text_encoding(codecs, texts):
    encoder, decoder, tokenizer = codecs
    ids, offsets = encoder.encode(pa.array(texts))
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected
    assert decoder.decode(ids, offsets) == tokenizer.decode_batch(
        expected, skip_special_tokens=False
    )


def test_decoder_matches_tokenizer_on_full_vocabulary(codecs):
    _, decoder, tokenizer = codecs
    ids = np.arange(tokenizer.get_vocab_size())
    expected = tokenizer.decode_batch(ids[:, None].tolist(), skip_special_tokens=False)
    assert decoder.decode(ids, np.arange(len(ids) + 1)) == expected


def test_cache_memory_is_bounded_for_texts_without_spaces(monkeypatch):
    monkeypatch.setattr(tokenizing, "_CACHED_BYTES", 50_000)
    definition = read_tokenizer_definition(PACKING_TOKENIZER)
    encoder = Encoder(definition)
    tokenizer = load_task_tokenizer(definition)
    baseline_bytes = pa.total_allocated_bytes()
    for i in range(100):
        text = chr(0x4E00 + i) * 1000
        assert (
            encoder.encode(pa.array([text]))[0].tolist()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert pa.total_allocated_bytes() - baseline_bytes < 200_000
