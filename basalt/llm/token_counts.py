"""Token counts of whole texts with a SentencePiece model.

Only lengths leave the tasks.  Texts are cut into batches of equal bytes, and a
text is cut further where the model can never join two characters: after the
first space of a run of spaces.  Each distinct piece is encoded once per worker.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .arrays import SpanCodes, flat, rows_of, slices

SPACE = "▁"


@functools.cache
def _counter(model_path: str) -> SpanCodes:
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    inner = any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.get_piece_size()))
    if inner or model.encode("a b") != model.encode("a") + model.encode("b") or len(model.encode("a  b")) != len(model.encode("a")) + len(model.encode(" b")):
        raise ValueError(f"{model_path}: texts can't be cut at spaces for this model")

    def count(pieces: list[bytes]) -> list[tuple[int]]:
        found = []
        for at in range(0, len(pieces), 2000):
            texts = [p.decode() for p in pieces[at:at + 2000]]
            found += [(len(ids),) for ids in model.encode(texts, num_threads=1)]
        return found

    return SpanCodes(count)


def _pieces(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Piece starts: row starts, and after a space that follows something else than a space or its mark.

    The space itself is left out: the model puts one before each text.  A space
    that ends its row stays with what precedes it.
    """
    mark = np.frombuffer(SPACE.encode(), np.uint8)
    space = raw == 32
    after = space.copy()
    after[2:] |= (raw[:-2] == mark[0]) & (raw[1:-1] == mark[1]) & (raw[2:] == mark[2])
    cut = np.flatnonzero(space[1:] & ~after[:-1]) + 1
    edge = np.zeros(len(raw) + 2, bool)
    edge[offsets] = True
    return cut[~edge[cut] & ~edge[cut + 1]]


def token_lengths(texts: pa.Array, model_path: str) -> np.ndarray:
    """Tokens of each text of one Arrow column, without begin or end marks; null counts as empty."""
    table, out = _counter(model_path), []
    for part in slices(texts):
        raw, offsets = flat(part)
        full = offsets[:-1][np.diff(offsets) > 0]
        cuts = _pieces(raw, offsets)
        starts = np.sort(np.concatenate((full, cuts + 1)))
        ends = np.sort(np.concatenate((offsets[1:][np.diff(offsets) > 0], cuts)))
        counts = np.zeros(len(part), np.int64)
        if len(starts):
            np.add.at(counts, rows_of(starts, offsets), table.count_of(raw, starts, ends))
        out.append(counts)
    return np.concatenate(out) if out else np.zeros(0, np.int64)


def count_tokens(docs: DataFrame, model_path: str, limit: int) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    One row for each input row, in any order, with repeated rows repeated: doc_id,
    n_bytes, n_tokens, over_limit.  A null text counts as empty (0 tokens), a null
    doc_id stays null, other columns are not read.
    """

    def measured(batches):
        for batch in batches:
            counts = token_lengths(batch.column(2), model_path)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts)], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "text")
    return rows.mapInArrow(measured, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
