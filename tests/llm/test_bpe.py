import os
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    documents,
    prose,
    rows_of,
    with_conflicting_columns,
)
from tillbook.llm import bpe
from tillbook.session import create_local_df

FRAGMENTS = [
    "'",
    "s",
    "r",
    "e",
    "l",
    "v",
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "7",
    "!",
    "=" * 9,
    "é",
    "漢",
    "😀",
    "𝐀",
]
FRAGMENTS += [
    "<|endoftext|>",
    "<|",
    "endoftext",
    "|>",
    "the",
    "tion",
    "\u0558",
    "\U000323b0",
]


def path_of(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.read_vocabulary(path_of("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(path_of("byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return bpe.Encoder(vocabulary)


def encode_in_chunks(encoder, text, chunk_size):
    chunks = [
        encoder.feed(text[i : i + chunk_size]) for i in range(0, len(text), chunk_size)
    ] + [encoder.feed("", final=True)]
    return [token for chunk in chunks for token in chunk.tolist()]


@given(
    st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30).map(
        "".join
    ),
    st.integers(1, 20),
)
@settings(deadline=None, max_examples=600)
def test_ids_match_reference_tokenizer_for_any_chunk_size(
    encoder, library, text, chunk_size
):
    expected = library.encode(text, add_special_tokens=False).ids
    encoder.merger.cache.clear()
    assert encode_in_chunks(encoder, text, chunk_size) == expected
    encoder.merger.cache.clear()
    assert [ids.tolist() for ids in encoder.encode_each([text, ""])] == [expected, []]


@pytest.mark.parametrize(
    "alphabet",
    ["a", "ab", "etaoinshr", "=-", " ", " \n", "0123456789", "漢字", "'!", "ÃÂ"],
)
def test_encodes_very_long_word_in_constant_memory(vocabulary, library, alphabet):
    text = "".join(random.Random(0).choices(alphabet, k=6000)) + "s end"
    encoder = bpe.Encoder(vocabulary)
    ids = []
    for offset in range(0, len(text), 97):
        ids += encoder.feed(text[offset : offset + 97]).tolist()
        assert (
            len(encoder.unmerged) <= 2 * vocabulary.lookahead
            and len(encoder.unsplit + encoder.unscanned) < 20
        )
    ids += encoder.feed("", final=True).tolist()
    assert (
        ids
        == encoder.encode(text).tolist()
        == library.encode(text, add_special_tokens=False).ids
    )


def make_small_vocabulary(merges):
    tokens = dict.fromkeys(
        [
            *(bytes([byte]) for byte in range(256)),
            *(left + right for left, right in merges),
        ]
    )
    return bpe.build_vocabulary(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, {}
    )


def test_lookahead_accounts_for_chained_merges():
    # A trailing "e" merges with "d", so "c" merges with "b" instead and "a" stays unmerged.
    chained_vocab = make_small_vocabulary(
        [(b"d", b"e"), (b"c", b"d"), (b"b", b"c"), (b"a", b"b")]
    )
    assert chained_vocab.merge(b"abcd")[0] != chained_vocab.merge(b"abcde")[0]
    assert chained_vocab.lookahead == 4
    assert (
        make_small_vocabulary([(b"a", b"b"), (b"b", b"c"), (b"c", b"d")]).lookahead == 1
    )


@pytest.mark.parametrize("seed", range(30))
def test_lookahead_is_sufficient_for_random_merge_lists(seed):
    rng = random.Random(seed)
    tokens = [b"a", b"b", b"c"]
    merges = []
    while len(merges) < 3 + seed:
        left, right = rng.choices(tokens[: 6 + seed // 3], k=2)
        if left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    random_vocab = make_small_vocabulary(merges)
    text = "".join(rng.choices("abc", k=600))
    assert encode_in_chunks(bpe.Encoder(random_vocab), text, 1) == random_vocab.merge(
        text.encode()
    )


@given(st.lists(st.integers(0, 300) | st.integers(0, 50_300), max_size=12))
@settings(deadline=None, max_examples=300)
def test_incremental_decoding_matches_reference_tokenizer(vocabulary, library, ids):
    decoder = bpe.Decoder(vocabulary)
    text = "".join(decoder.feed([token]) for token in ids) + decoder.feed(
        [], final=True
    )
    assert text == library.decode(ids, skip_special_tokens=False)


def test_dataframe_encode_decode_round_trip(spark, vocabulary, library):
    rows = [
        (1, prose(1, 3000, "east")),
        (2, "a<|endoftext|>b"),
        (3, "x " * (bpe.FEED_CHUNK_SIZE // 2)),
        *EDGE_CASE_DOCS,
    ]
    expected = Counter(
        (doc_id, tuple(library.encode(text or "").ids), text or "")
        for doc_id, text in rows
    )
    docs = with_conflicting_columns(documents(spark, rows), "token_ids", "decoded")
    for result in (
        bpe.encode_and_decode(docs, vocabulary),
        bpe.decode(bpe.encode(docs, vocabulary), vocabulary),
    ):
        assert rows_of(result, "doc_id", "token_ids", "decoded") == expected
    assert bpe.encode_and_decode(documents(spark, []), vocabulary).collect() == []


def test_decode_skips_null_and_unknown_ids(spark, vocabulary):
    df = create_local_df(
        spark, [(None,), ([None, 64, -1, 99_999],)], "token_ids array<int>"
    )
    assert rows_of(bpe.decode(df, vocabulary), "decoded") == {("",): 1, ("a",): 1}


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.read_vocabulary(path_of("word_bpe_49k.json"))
    with pytest.raises(ValueError, match="before it makes it"):
        bpe.compute_lookahead([(b"ab", b"c"), (b"a", b"b")])
