"""Encode text columns to token ids and decode token id columns to text. Neither requires a shuffle."""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boomgate.llm.bpe.transducers import Decoder, Encoder
from boomgate.llm.bpe.vocabulary import Vocabulary
from boomgate.llm.tasks import Columns, with_computed_columns, prepare_session

MAX_TOKENIZER_BYTES = 64 << 20
DECODE_BATCH_ROWS = 256

_encoder_cache: WeakKeyDictionary = WeakKeyDictionary()


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to ``filename`` in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], filename)


def _broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast[Vocabulary]:
    """Load and broadcast the vocabulary. Only the driver needs the file and the memory to parse it."""
    if os.path.getsize(path) > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer file.")
    return spark.sparkContext.broadcast(
        Vocabulary(Path(path).read_text(encoding="utf-8"))
    )


def _get_encoder(tokenizer: Broadcast[Vocabulary]) -> Encoder:
    """Return a cached encoder so its word cache is reused across tasks. The worker frees it with the broadcast."""
    if tokenizer not in _encoder_cache:
        _encoder_cache[tokenizer] = Encoder(tokenizer.value)
    return _encoder_cache[tokenizer]


def _encode(tokenizer: Broadcast[Vocabulary], texts: list[bytes]) -> Columns:
    encoder = _get_encoder(tokenizer)
    return {
        "token_ids": [
            encoder.feed(text.decode(errors="replace"), final=True) for text in texts
        ]
    }


def _round_trip(
    tokenizer: Broadcast[Vocabulary], readable: bool, texts: list[bytes]
) -> Columns:
    encoded = _encode(tokenizer, texts)
    decoder = Decoder(tokenizer.value, readable=readable)
    return {
        **encoded,
        "decoded": [decoder.feed(ids, final=True) for ids in encoded["token_ids"]],
    }


def with_token_ids(
    df: DataFrame, tokenizer_file: str, *, text: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column, empty for null text. Special tokens in the text are encoded, but none are added."""
    encode = partial(_encode, _broadcast_vocabulary(df.sparkSession, tokenizer_file))
    return with_computed_columns(df, text, encode, "token_ids array<int>")


def with_decoded(
    df: DataFrame,
    tokenizer_file: str,
    *,
    ids: str = "token_ids",
    readable: bool = False,
) -> DataFrame:
    """Add a ``decoded`` column using ``Decoder``. Null ids are skipped, and a null array decodes to an empty string."""
    prepare_session(df.sparkSession)
    tokenizer = _broadcast_vocabulary(df.sparkSession, tokenizer_file)

    @F.arrow_udf("string")
    def decode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(tokenizer.value, readable=readable)
        for batch in batches:
            for start in range(0, len(batch), DECODE_BATCH_ROWS):
                chunk = batch[start : start + DECODE_BATCH_ROWS]
                yield pa.array(
                    [
                        decoder.feed(row_ids.values.to_numpy(), final=True)
                        for row_ids in chunk
                    ],
                    pa.string(),
                )

    return df.withColumn(
        "decoded", decode_udf(F.coalesce(F.array_compact(ids), F.array()))
    )


def with_round_trip(
    df: DataFrame, tokenizer_file: str, *, text: str = "text", readable: bool = False
) -> DataFrame:
    """Add both the ``token_ids`` and ``decoded`` columns, using one Python worker instead of two."""
    round_trip = partial(
        _round_trip, _broadcast_vocabulary(df.sparkSession, tokenizer_file), readable
    )
    return with_computed_columns(
        df, text, round_trip, "token_ids array<int>, decoded string"
    )
