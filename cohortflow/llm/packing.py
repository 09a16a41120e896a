"""Pack tokenized documents into training sequences of a fixed length.

Only documents longer than a sequence are cut. Each sequence is filled greedily with the longest pieces that
fit. If room is left, its smallest piece makes way for two unpacked ones that fill the larger gap more
tightly. Pieces are packed in groups of a bounded size, so memory does not grow with the corpus; a group
wastes at most about one sequence more than a single large one would.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved
from cohortflow.llm.tokens import word_tokenizer

SEQUENCE_TOKENS = 2048
#: Follows the ids of every document.
END_ID = 0
#: Pieces, and tokens on average, packed together in one task.
GROUP_PIECES, GROUP_TOKENS = 50_000, 8_000_000
#: Documents tokenized at once.
TEXTS = 500


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each piece. Lengths are from 1 to ``capacity``."""
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    open_lengths = sum(1 << n for n, count in enumerate(left) if count)  # bit n: a piece of length n is unpacked

    def take(n: int) -> None:
        nonlocal open_lengths
        left[n] -= 1
        if not left[n]:
            open_lengths &= ~(1 << n)

    def give_back(n: int) -> None:
        nonlocal open_lengths
        left[n] += 1
        open_lengths |= 1 << n

    def longest(room: int) -> int:
        return (open_lengths & ((2 << room) - 1)).bit_length() - 1

    def best_pair(room: int, above: int) -> tuple[int, int] | None:
        """Two unpacked pieces that fill ``room`` best, with more than ``above`` tokens."""
        found = None
        long = longest(room - 1)
        while long > 0 and 2 * long > above:
            take(long)
            short = longest(min(long, room - long))
            give_back(long)
            if short > 0 and long + short > above:
                found, above = (long, short), long + short
                if above == room:
                    break
            long = longest(long - 1)
        return found

    sequences: list[list[int]] = []
    while open_lengths:
        packed, room = [], capacity
        while room and (n := longest(room)) > 0:
            take(n)
            packed.append(n)
            room -= n
        if room and len(packed) > 1 and (pair := best_pair(room + packed[-1], packed[-1])):
            give_back(packed.pop())
            for n in pair:
                take(n)
                packed.append(n)
        sequences.append(packed)

    flat = np.array([n for packed in sequences for n in packed], np.int64)
    sequence = np.repeat(np.arange(len(sequences)), [len(packed) for packed in sequences])
    ends = np.cumsum(flat)
    first = np.flatnonzero(np.diff(sequence, prepend=-1))
    offset = ends - flat - np.repeat((ends - flat)[first], np.diff(np.append(first, len(flat))))
    # The k-th place for a length goes to the k-th piece of that length.
    piece, place = np.argsort(lengths, kind="stable"), np.argsort(flat, kind="stable")
    of_piece = np.empty((2, len(lengths)), np.int64)
    of_piece[:, piece] = sequence[place], offset[place]
    return of_piece[0], of_piece[1]


def token_pieces(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of every document: ``piece`` from 0, ``start``, ``length`` and ``ids``.

    The ids are unsigned little-endian numbers of two bytes if all of the tokenizer's fit, else of four.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        for batch in batches:
            for row in range(0, batch.num_rows, TEXTS):
                part = batch.slice(row, TEXTS)
                ids, offsets = tokenizer.encode(part.column("text"))
                line = np.insert(ids.astype(tokenizer.id_type), offsets[1:], END_ID)
                begin = offsets + np.arange(len(offsets))
                tokens = np.diff(begin)
                cuts = -(-tokens // SEQUENCE_TOKENS)
                document = np.repeat(np.arange(len(tokens)), cuts)
                piece = np.arange(len(document)) - np.repeat(np.cumsum(cuts) - cuts, cuts)
                start = piece * SEQUENCE_TOKENS
                at = (np.append(begin[document] + start, len(line)) * line.itemsize).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id").take(pa.array(document)), pa.array(piece.astype(np.int32)), pa.array(start),
                     pa.array(np.minimum(SEQUENCE_TOKENS, tokens[document] - start)),
                     pa.Array.from_buffers(pa.binary(), len(document), [None, pa.py_buffer(at), pa.py_buffer(line)])],
                    ["id", "piece", "start", "length", "ids"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(pieces, f"id {kind}, piece int, start long, length long, ids binary")


def filled_sequences(group: pa.Table) -> pa.Table:
    """The pieces of one group put together: ``sequence_id``, ``ids`` and ``pieces`` of every sequence."""
    sequence, offset = best_two_fit(group["length"].to_numpy(), SEQUENCE_TOKENS)
    order = np.lexsort((offset, sequence))
    placed = group.append_column("offset", pa.array(offset)).take(pa.array(order)).combine_chunks()
    length = placed["length"].to_numpy()
    cuts = placed["ids"].combine_chunks()
    at = np.frombuffer(cuts.buffers()[1], np.int32)[[cuts.offset, cuts.offset + len(cuts)]]
    ids = np.frombuffer(cuts.buffers()[2], f"<u{(at[1] - at[0]) // length.sum()}", length.sum(), at[0]).astype("<u4")
    first = np.append(np.flatnonzero(np.diff(sequence[order], prepend=-1)), len(order)).astype(np.int32)
    ends = (4 * np.append(0, np.cumsum(length))[first]).astype(np.int32)
    names = ["id", "piece", "start", "length", "offset"]
    pieces = pa.StructArray.from_arrays([placed[name].combine_chunks() for name in names], names)
    number = group["packed_in"][0].as_py() * (1 << 32) + np.arange(len(first) - 1)
    return pa.table({
        "sequence_id": pa.array(number),
        "ids": pa.Array.from_buffers(pa.binary(), len(number), [None, pa.py_buffer(ends), pa.py_buffer(ids)]),
        "pieces": pa.ListArray.from_arrays(pa.array(first), pieces)})


def pack_documents(docs: DataFrame, definition: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Sequences of at most 2048 tokens that hold every document of ``docs`` once.

    ``definition`` is the content of a tokenizer file (see ``tokens``). Returns one row per sequence:
    ``sequence_id``, ``ids`` (its tokens as little-endian unsigned 32-bit numbers) and ``pieces``, which tells
    in order what the sequence holds: the ``id`` of the document, ``piece`` (from 0), ``start`` (ids of the
    document before it), ``length`` and ``offset`` (the place in the sequence, without gaps). A null or empty
    text is one piece with the end id alone. Repeated rows are packed as often as they come. Other columns are
    ignored. An empty table gives an empty result.
    """
    pieces = saved(token_pieces(docs, definition, id_col, text_col), "pieces")
    size = pieces.agg(F.count("*").alias("pieces"), F.coalesce(F.sum("length"), F.lit(0)).alias("tokens")).first()
    groups = max(1, -(-size["pieces"] // GROUP_PIECES), -(-size["tokens"] // GROUP_TOKENS))

    # Pieces are dealt out in turn, so groups are equally large whatever the ids are.
    dealt = pieces.withColumn("packed_in", F.pmod(F.monotonically_increasing_id(), F.lit(groups)))
    kind = pieces.schema["id"].dataType.simpleString()
    return dealt.groupBy("packed_in").applyInArrow(
        filled_sequences,
        f"sequence_id long, ids binary, pieces array<struct<id:{kind},piece:int,start:long,length:long,offset:long>>")
