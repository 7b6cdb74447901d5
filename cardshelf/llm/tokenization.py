"""Turning documents into token ids, cut into pieces that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardshelf.llm.arrays import (
    Ragged,
    lengths_to_bounds,
    concat_ranges,
    iter_text_blocks,
)
from cardshelf.llm.corpus import text_bytes

_BLOCK_BYTES = 2**25
_BLOCK_ROWS = 2**16
_ENCODE_BATCH_BYTES = 2**13
# In UTF-8, every white-space character starts with one of these bytes.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def default_tokenizer_path() -> Path:
    """The byte-level BPE vocabulary in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize(
    docs: DataFrame, tokenizer_file: str | Path, max_tokens: int = 2048, end_id: int = 0
) -> DataFrame:
    """The pieces of every row's token ids, which end in ``end_id``. A null or empty text is that id alone.

    Only a document of more than ``max_tokens`` ids is cut: its first piece takes the odd ids, and all
    others are full. Repeated rows each yield their pieces, and other columns are left out.

    Returns:
        ``doc_id``, ``piece`` (from 0), ``start`` (the ids before it in its document), ``length``, and
        the ``ids`` as little-endian unsigned 32-bit numbers.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be at least 1")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or TextEncoder(definition.value)
            first = 0
            for ids in encoder.encode(batch["text"]):
                yield _pieces(
                    batch["doc_id"].slice(first, len(ids)), ids, max_tokens, end_id
                )
                first += len(ids)

    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    return docs.select(F.col("doc_id").cast("bigint"), text_bytes()).mapInArrow(
        cut_pieces, schema
    )


class TextEncoder:
    """Gives the ids that a ``tokenizers`` definition gives, without adding special tokens.

    A plain byte-level BPE never lets a token reach across the space before a word. For such a
    definition each distinct word of a block is encoded only once, which is several times faster.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core to itself.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = None
        if _preserves_word_boundaries(json.loads(definition)):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = [
                len(token) for token in vocabulary
            ]

    def encode(self, texts: pa.Array) -> Iterator[Ragged]:
        """The ids of all ``texts`` in order, some texts at a time."""
        for _, block in iter_text_blocks(texts, _BLOCK_BYTES, _BLOCK_ROWS):
            parts = [part for _, part in block.blocks()]
            if self._token_bytes is None:
                yield from map(self._encode_each, parts)
            else:
                yield from self._encode_by_word(parts)

    def _encode_each(self, texts: Ragged) -> Ragged:
        decoded = [text.tobytes().decode(errors="replace") for text in texts]
        encodings = self._tokenizer.encode_batch_fast(decoded, add_special_tokens=False)
        ids = [np.array(encoding.ids, "<u4") for encoding in encodings]
        return Ragged(np.concatenate(ids), lengths_to_bounds([len(own) for own in ids]))

    def _encode_by_word(self, parts: list[Ragged]) -> Iterator[Ragged]:
        words, first_words = zip(
            *(_split_before_words(_as_valid_utf8(part)) for part in parts), strict=True
        )
        encoded = pa.concat_arrays(words).dictionary_encode()
        known = self._encode_words(Ragged.of_texts(encoded.dictionary))
        lengths = known.lengths
        all_codes = Ragged(
            encoded.indices.to_numpy(), lengths_to_bounds([len(own) for own in words])
        )
        for codes, firsts in zip(all_codes, first_words, strict=True):
            counts = lengths.take(codes)
            yield Ragged(
                known.values.take(concat_ranges(known.bounds.take(codes), counts)),
                lengths_to_bounds(counts)[firsts],
            )

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode many words as one text, and tell their ids apart by the bytes that each token stands for."""
        ids = [np.zeros(0, "<u4")]
        for _, block in words.blocks(_ENCODE_BATCH_BYTES):
            # The first word of a document has no space before it, and must start a text here too.
            opens_text = ~_is_word_start(block.values)[block.bounds[:-1]] | (
                block.lengths < 2
            )
            bounds = np.union1d(block.bounds[:-1][opens_text], block.bounds[[0, -1]])
            ids.append(self._encode_each(Ragged(block.values, bounds)).values)
        ids = np.concatenate(ids)
        return Ragged(
            ids,
            np.searchsorted(lengths_to_bounds(self._token_bytes[ids]), words.bounds),
        )


def _preserves_word_boundaries(definition: dict) -> bool:
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and splitter.items()
        >= {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}.items()
        and model.get("type") == "BPE"
        and not any(
            model.get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(
            token["content"].isascii()
            and token["content"].split() == [token["content"]]
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in definition["added_tokens"]
        )
    )


def _as_valid_utf8(texts: Ragged) -> Ragged:
    try:
        texts.to_binary().cast(pa.string())
    except pa.ArrowInvalid:
        return Ragged.of_texts(
            pa.array([text.tobytes().decode(errors="replace") for text in texts])
        )
    return texts


def _is_word_start(data: np.ndarray) -> np.ndarray:
    """True at each space that is surely followed by something other than white space."""
    return (data == ord(" ")) & np.append(~_MAY_START_SPACE.take(data[1:]), False)


def _split_before_words(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """The texts in pieces that each start at the space before a word, and the bounds of each text's pieces."""
    is_cut = np.append(_is_word_start(texts.values), True)
    is_cut[texts.bounds[texts.bounds > 0] - 1] = False
    is_cut[texts.bounds] = True
    cuts = np.flatnonzero(is_cut)
    return Ragged(texts.values, cuts).to_binary(), np.searchsorted(cuts, texts.bounds)


def _pieces(
    doc_ids: pa.Array, ids: Ragged, max_tokens: int, end_id: int
) -> pa.RecordBatch:
    totals = ids.lengths + 1
    counts = (totals + max_tokens - 1) // max_tokens
    rows = np.repeat(np.arange(len(ids)), counts)
    numbers = concat_ranges(np.zeros_like(counts), counts)
    ends = totals[rows] - (counts[rows] - 1 - numbers) * max_tokens
    lengths = np.minimum(ends, max_tokens)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": numbers.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": Ragged(
                np.insert(ids.values, ids.bounds[1:], end_id),
                lengths_to_bounds(lengths),
            ).to_binary(),
        }
    )
