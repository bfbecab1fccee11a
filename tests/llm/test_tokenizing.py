import random
import tracemalloc
from pathlib import Path

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from daybook.llm import queries, tokenizing, word_cache
from daybook.llm.batches import to_lists
from daybook.llm.tokenizing import WordEncoder
from daybook.llm.word_cache import WordCache

# Synthetic fragments that are randomly concatenated into fuzz test inputs.
TEXT_FRAGMENTS = [
    *"aeSTéÉßẞİıΣςЖяǅʼعבͺ한中😀7².,;:!?'~<-",
    *"\x00\x1c\x85\xa0\u0301\u0345\u1100\u1161\t\n\x0b\r",
    *[" "] * 12,
    "the",
    "Ing",
    "'s",
    "'LL",
    "<|endoftext|>",
    "long" * 20,
]


@pytest.fixture(scope="module")
def definition():
    return Path(queries.VOCABULARY.path.removeprefix("file:")).read_text("utf-8")


def generate_fuzz_texts(count):
    rng = random.Random(count)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(count)
    ]


def assert_same_ids(encoder, tokenizer, texts):
    actual = to_lists(
        *encoder.encode(pa.array(["before", *texts, "after"])[1:-1])
    ).to_pylist()
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize(
    "remembered, slot_bits", [(1 << 20, 22), (1 << 20, 2), (300, 22), (0, 22)]
)
def test_hash_collisions_and_full_cache_do_not_affect_token_ids(
    definition, monkeypatch, remembered, slot_bits
):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_BYTES", remembered)
    monkeypatch.setattr(word_cache, "_SLOT_BITS", slot_bits)
    encoder = WordEncoder(definition)
    tokenizer = Tokenizer.from_str(definition)
    for texts in (
        ["", " "],
        ["\xa0"],
        generate_fuzz_texts(1000),
        generate_fuzz_texts(1001),
        generate_fuzz_texts(1000),
    ):
        assert_same_ids(encoder, tokenizer, texts)


def test_token_ids_match_tokenizer_across_unicode_code_points(definition):
    texts = [f"{c} a{c}b {c}{c}, A{c}?!" for c in map(chr, range(0x900))]
    assert_same_ids(WordEncoder(definition), Tokenizer.from_str(definition), texts)


@pytest.mark.parametrize(
    "change",
    [
        lambda tokenizer: tokenizer.add_tokens(["he"]),
        lambda tokenizer: setattr(
            tokenizer, "normalizer", normalizers.Replace("th", "d")
        ),
        lambda tokenizer: setattr(
            tokenizer, "pre_tokenizer", pre_tokenizers.WhitespaceSplit()
        ),
    ],
)
def test_custom_tokenizers_use_full_tokenization_pipeline(definition, change):
    tokenizer = Tokenizer.from_str(definition)
    change(tokenizer)
    assert_same_ids(
        WordEncoder(tokenizer.to_str()),
        tokenizer,
        ["the other, end.", *generate_fuzz_texts(300)],
    )


def test_simple_words_use_fast_path(definition, monkeypatch):
    encoder = WordEncoder(definition)
    fallback_texts = []
    original_encode = encoder._encode_each
    monkeypatch.setattr(
        encoder,
        "_encode_each",
        lambda texts: fallback_texts.extend(texts) or original_encode(texts),
    )
    assert_same_ids(
        encoder, Tokenizer.from_str(definition), ["Über books, книги isn't sold?!"]
    )
    assert fallback_texts == ["isn't ~ "]


def test_peak_memory_for_short_text_stays_low_with_large_cache(definition):
    encoder = WordEncoder(definition)
    encoder.encode(pa.array([f"w{n}" for n in range(50_000)]))
    tracemalloc.start()
    try:
        encoder.encode(pa.array(["w1 w49999"]))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 50_000


def test_recomputes_only_words_exceeding_cache_capacity():
    compute_calls = []

    def compute(words):
        compute_calls.append(words.to_pylist())
        return pa.array([word.upper().encode() for word in compute_calls[-1]])

    cache = WordCache(compute, word_bytes=6)
    for _ in range(2):
        values = cache.values_of(pa.array(["one", "", "two", "one", "three", "three"]))
        assert values.to_pylist() == [b"ONE", b"", b"TWO", b"ONE", b"THREE", b"THREE"]
    assert compute_calls == [["one", "two", "three"], ["three"]]
