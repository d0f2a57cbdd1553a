"""Test that token IDs match tiktoken, including after appends and edits, and decode back to the original text."""

import random
import struct
from unittest import mock

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from fleet_alarms.llm.jobs import production_vocabulary
from fleet_alarms.llm.pieces import SPLIT_PATTERN
from fleet_alarms.llm.prefix_bpe import PrefixEncoder
from fleet_alarms.llm.tokenization import (
    Vocabulary,
    apply_edits,
    decode_ids,
    encode_texts,
)
from fleet_alarms.sources.tables import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_from_texts,
    prose,
)

TEXTS = st.text(
    st.sampled_from("the ing'sl  \n\r\t\x1c\x85\u00a0\u2003.!09²éß\u0301д漢😀𝐀𝟙"),
    max_size=40,
)
SINGLE_BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def make_reference_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: pack_token_ids(*encoding.encode_ordinary(text))


def pack_token_ids(*ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def random_ranks(rng):
    merged_tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(60)
    )
    return SINGLE_BYTE_RANKS | {
        token: rank for rank, token in enumerate(merged_tokens, start=256)
    }


@pytest.fixture(scope="module")
def vocabulary():
    return production_vocabulary()


@pytest.fixture(scope="module")
def expected(vocabulary):
    return make_reference_encoder(vocabulary.ranks)


def test_encoded_documents_match_tiktoken_and_round_trip(spark, vocabulary, expected):
    texts = [
        *EDGE_CASE_TEXTS,
        "It's <|endoftext|>  \n",
        prose(1, 150_000, "zu"),
        prose(2, 3000).replace(" ", ""),
        " " * 3000,
    ]
    encoded_df = encode_texts(make_documents_from_texts(spark, texts), vocabulary)
    rows = collect_by_id(decode_ids(encoded_df, vocabulary, keep=encoded_df.columns))
    for doc_id, text in enumerate(texts):
        ids = expected(text or "")
        assert rows[doc_id][1:] == (ids, len(ids) // 4, True, (text or "").encode())


def test_all_tokens_and_random_token_pairs_match_tiktoken(vocabulary, expected):
    tokens = [token.decode(errors="ignore") for token in vocabulary.ranks]
    text = "\n".join(tokens) + "".join(random.Random(0).choices(tokens, k=20_000))
    assert vocabulary.encoder.encode(text) == expected(text)


@pytest.mark.parametrize("lead", ["a", "1", "#"])
def test_pretokenization_matches_tiktoken_for_every_code_point(lead):
    # The leading character merges with the next character's first byte if and only if both are in the same piece.
    ranks = SINGLE_BYTE_RANKS | {
        lead.encode() + bytes([byte]): 256 + byte for byte in range(256)
    }
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x40000),
        *range(0xE0000, 0xE1000),
        0x10FFFF,
    ]
    text = "".join(lead + chr(code_point) for code_point in code_points)
    assert PrefixEncoder(ranks).encode(text) == make_reference_encoder(ranks)(text)


@pytest.mark.parametrize("seed", range(20))
def test_vocabularies_with_unordered_and_unreachable_tokens(seed):
    rng = random.Random(seed)
    ranks = random_ranks(rng)
    text = "\n".join(
        "".join(rng.choices("abc", k=rng.randint(1, 25))) for _ in range(200)
    )
    assert PrefixEncoder(ranks, memo_size=50).encode(text) == make_reference_encoder(
        ranks
    )(text)


@settings(max_examples=500, deadline=None, database=None)
@given(TEXTS, TEXTS, TEXTS, TEXTS)
def test_incremental_edit_matches_full_reencoding(
    vocabulary, expected, prefix, old, new, suffix
):
    edited_ids = vocabulary.encoder.edit(
        expected(prefix + old + suffix), len(prefix), len(prefix + old), new
    )
    assert edited_ids == expected(prefix + new + suffix)


@pytest.mark.parametrize("seed", range(10))
def test_edits_inside_long_pieces_match_full_reencoding(seed):
    rng = random.Random(seed)
    ranks = random_ranks(rng)
    encoder = PrefixEncoder(ranks)
    reference_encode = make_reference_encoder(ranks)
    for alphabet in ["a", "ab", "abc", "aabbcc."] * 50:
        prefix, old, new, suffix = (
            "".join(rng.choices(alphabet, k=rng.randint(0, max_len)))
            for max_len in (60, 3, 3, 60)
        )
        assert encoder.edit(
            reference_encode(prefix + old + suffix), len(prefix), len(prefix + old), new
        ) == reference_encode(prefix + new + suffix)


@pytest.mark.parametrize("place", [0, 5_000, 10_000])
def test_edit_in_text_without_whitespace_reencodes_few_bytes(
    vocabulary, expected, place
):
    text = "".join(random.Random(3).choices("天地人日月山川the", k=10_000))
    with mock.patch.object(
        vocabulary.encoder, "last_tokens", wraps=vocabulary.encoder.last_tokens
    ) as last_tokens_spy:
        edited_ids = vocabulary.encoder.edit(expected(text), place, place + 2, "水")
    assert edited_ids == expected(text[:place] + "水" + text[place + 2 :])
    assert sum(len(call.args[0]) for call in last_tokens_spy.call_args_list) < 100


def test_append_extends_last_tokens_table(vocabulary):
    encoder = vocabulary.encoder
    word = b" internationalization"
    for length in range(len(word)):
        assert encoder.last_tokens(
            word, known=encoder.last_tokens(word[:length])
        ) == encoder.last_tokens(word)


def test_edits_with_null_fields_append_insert_or_delete(spark, vocabulary, expected):
    ids = expected("one two three")
    edits = [
        (ids, None, None, "fold"),
        (ids, 4, None, "ne"),
        (ids, -5, 4, None),
        (ids, 8, 99, "3"),
    ]
    edits.append((None, 2, 1, "new"))
    schema = "doc_id long, token_ids binary, start int, end int, replacement string"
    edited_df = apply_edits(
        create_local_df(
            spark, [(doc_id, *edit) for doc_id, edit in enumerate(edits)], schema
        ),
        vocabulary,
    )
    expected_texts = [
        "one two threefold",
        "one netwo three",
        "two three",
        "one two 3",
        "new",
    ]
    assert [row.token_ids for row in sorted(edited_df.collect())] == list(
        map(expected, expected_texts)
    )


def test_malformed_token_ids_decode_to_null(spark):
    rows = list(
        enumerate(
            [
                None,
                pack_token_ids(104, 105)[:-1],
                pack_token_ids(104, 256),
                pack_token_ids(2**32 - 1),
                pack_token_ids(104, 105),
                b"",
            ]
        )
    )
    decoded_df = decode_ids(
        create_local_df(spark, rows, "doc_id long, token_ids binary"),
        Vocabulary(SINGLE_BYTE_RANKS),
    )
    assert [row.decoded for row in sorted(decoded_df.collect())] == [
        None,
        None,
        None,
        None,
        b"hi",
        b"",
    ]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="single byte"):
        Vocabulary({b"a": 0})
