"""Test the streaming BPE encoder and decoder against the Hugging Face tokenizers library."""

import random
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from boomgate.llm import queries
from boomgate.llm.bpe.columns import tokenizer_path, with_decoded, with_token_ids
from boomgate.llm.bpe.transducers import Decoder, Encoder
from boomgate.llm.bpe.vocabulary import Vocabulary, compute_max_lookahead
from tests.comparing import collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_fuzz_texts,
    read_sample_texts,
    sha256,
    write_corpus,
)

FUZZ_FRAGMENTS = [
    *"   \n\t'''srelvd.!1٣ΣİÉß中😀’",
    *map(
        chr,
        (0x1C, 0x85, 0xA0, 0x301, 0x323, 0x338, 0x1100, 0x1161, 0x11A8, 0x2028, 0x3000),
    ),
    *(
        "the",
        "ing",
        "'re",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "<|end",
        "</w>",
    ),
    *("a" * 45, "ha" * 90, "!" * 70, "'" * 50, " " * 50),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def both(request):
    path = tokenizer_path(request.param)
    return Vocabulary(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


def feed_random_chunks(rng, transducer, sequence):
    offsets = sorted(
        rng.choices(range(len(sequence) + 1), k=rng.choice([0, 2, len(sequence) // 3]))
    )
    chunks = [
        sequence[start:end]
        for start, end in zip([0, *offsets], [*offsets, len(sequence)])
    ]
    return [
        transducer.feed(chunk, final=index == len(offsets))
        for index, chunk in enumerate(chunks)
    ]


def test_encoding_and_decoding_are_independent_of_chunk_boundaries(both):
    (vocabulary, reference), rng = both, random.Random(1)
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)
    for text in generate_fuzz_texts(rng, FUZZ_FRAGMENTS, 700, 30):
        ids = reference.encode(text, add_special_tokens=False).ids
        assert (
            np.concatenate(feed_random_chunks(rng, encoder, text)).tolist() == ids
        ), text
        assert "".join(feed_random_chunks(rng, decoder, ids)) == reference.decode(
            ids, skip_special_tokens=False
        )


def test_fast_path_matches_reference_for_every_character(both):
    vocabulary, reference = both
    text = "".join(
        f"a{char}b {char}{char} 1{char}!"
        for char in map(chr, [*range(0x250), *range(0x2010, 0x205F)])
    )
    assert (
        Encoder(vocabulary).feed(text, final=True).tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )


def test_encoder_streams_long_word_with_bounded_buffer(both):
    (vocabulary, reference), rng = both, random.Random(2)
    encoder, ids = Encoder(vocabulary), []
    chunks = generate_fuzz_texts(
        rng, ["the", "ing", "a", "a", "ha", "é", "tion", "international"], 300, 40
    )
    for chunk in chunks:
        ids += encoder.feed(chunk).tolist()
        assert encoder.held < 2 * vocabulary.lookahead
    assert (
        ids + encoder.feed("", final=True).tolist()
        == reference.encode("".join(chunks), add_special_tokens=False).ids
    )


def test_decoding_invalid_utf8_and_unknown_ids_matches_reference(both):
    (vocabulary, reference), rng = both, random.Random(3)
    for _ in range(500):
        ids = rng.choices([*range(90, 260), 60_000, 49_407], k=rng.randint(0, 12))
        assert "".join(
            feed_random_chunks(rng, Decoder(vocabulary), ids)
        ) == reference.decode(ids, skip_special_tokens=False)


def test_max_lookahead_follows_merge_chains_of_increasing_rank():
    assert compute_max_lookahead([("c", "d"), ("b", "c"), ("a", "b")]) == 3
    assert compute_max_lookahead([("a", "b"), ("b", "c"), ("c", "d")]) == 1
    with pytest.raises(ValueError, match="before it is made"):
        compute_max_lookahead([("ab", "c"), ("a", "b")])


def test_token_round_trip_query_matches_reference(spark, tmp_path, data_dir):
    texts = (
        EDGE_CASE_TEXTS
        + generate_fuzz_texts(random.Random(4), FUZZ_FRAGMENTS, 100, 30)
        + read_sample_texts(data_dir)
    )
    result_df = queries.token_round_trip(
        spark, write_corpus(tmp_path, documents=enumerate(texts))
    )
    reference = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    encodings = reference.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for encoding, row in zip(encodings, sorted(result_df.collect()), strict=True):
        decoded = reference.decode(encoding.ids, skip_special_tokens=False)
        assert row[1:] == (
            len(encoding.ids),
            sha256(" ".join(map(str, encoding.ids))),
            sha256(decoded),
        )


def test_with_decoded_returns_original_or_readable_text(spark):
    docs_df = documents(spark, [(1, "  Héllo,\n😀 WORLD "), (2, None)])
    for name, expected in (
        ("byte_bpe_50k.json", "  Héllo,\n😀 WORLD "),
        ("word_bpe_49k.json", "héllo , 😀 world"),
    ):
        decoded_df = with_decoded(
            with_token_ids(docs_df, tokenizer_path(name)),
            tokenizer_path(name),
            readable=True,
        )
        assert collect_sorted_tuples(decoded_df, "doc_id", "decoded") == [
            (1, expected),
            (2, ""),
        ]
    null_ids_df = spark.sql("VALUES (array(64, NULL, 65)), (NULL) AS rows(token_ids)")
    assert collect_sorted_tuples(
        with_decoded(null_ids_df, tokenizer_path("byte_bpe_50k.json")), "decoded"
    ) == [("",), ("ab",)]
