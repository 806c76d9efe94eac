"""SentencePiece encoding through a table of distinct chunks, and decoding.

A text is marked by writing spaces as "▁". Where no piece of the vocabulary has
a marker after another character, no merge can cross the start of a marked
word, so the text can be cut there and each distinct chunk encoded just once.
A batch of documents keeps one table from chunk to ids, and a document's ids
are looked up in it by position.

The table belongs to the task that fills it. A table over the whole corpus
would save little more and would send every word of every text over the
network.
"""

from __future__ import annotations

import re
from array import array

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from chainlens.session import ship_package

MARKER = "▁"
# A run of markers with all that follows up to the next ones.
_CHUNK = re.compile(f"{MARKER}+[^{MARKER}]*")
# Chunks that a table holds, about 60 MB, before it starts anew.
TABLE_SIZE = 200_000
# Documents that are cut into chunks together.
AT_ONCE = 256


class Pieces:
    """Encodes and decodes texts exactly as the SentencePiece processor of ``model`` does."""

    def __init__(self, model: bytes):
        self.model = model
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        # What is left of a chunk that is only a marker is empty, so its id is looked up.
        marker = self.processor.piece_to_id(MARKER)
        self.start = {MARKER: array("i", [marker]).tobytes()}
        self.table = dict(self.start)
        pieces = map(self.processor.id_to_piece, range(self.processor.get_piece_size()))
        crossing = any(re.search(f"[^{MARKER}]{MARKER}", piece) for piece in pieces)
        # A chunk is encoded without its first marker, which the processor writes
        # again. Models that don't, or that change a text twice, take whole texts.
        marked = [self.processor.normalize(text) for text in ("a  b ", "ﬁ\u3000\n c")]
        self.by_chunk = not crossing and marker != self.processor.unk_id() and all(
            text[:1] == MARKER and self.processor.normalize(text[1:]) == text for text in marked)

    def __reduce__(self):
        return Pieces, (self.model,)

    def encode(self, texts: list[str]) -> pa.ListArray:
        """The ids of each text. All chunks that the table lacks are encoded in one call."""
        if self.by_chunk:
            chunked = [_CHUNK.findall(self.processor.normalize(text)) for text in texts]
            wanted = set().union(*chunked)
            missing = list(wanted - self.table.keys())
            if len(self.table) + len(missing) > TABLE_SIZE:
                self.table, missing = dict(self.start), list(wanted - self.start.keys())
            self.table.update(zip(missing, self._packed([chunk[1:] for chunk in missing])))
            found = [b"".join(map(self.table.__getitem__, chunks)) for chunks in chunked]
        else:
            found = self._packed(texts)
        ends = np.cumsum([0, *map(len, found)]) // 4
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def _packed(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as 32-bit integers, which join faster than lists."""
        return [array("i", ids).tobytes() for ids in self.processor.encode(texts, num_threads=1)]

    def decode(self, ids: list[int]) -> str:
        return self.processor.decode(ids)


def read_pieces(path: str) -> Pieces:
    """The vocabulary in a ``.model`` file on the driver's disk; tasks get it from the driver."""
    with open(path, "rb") as file:
        return Pieces(file.read())


def with_ids(docs: DataFrame, pieces: Pieces, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with the array of piece ids of each whole text, without begin and end ids.

    Null and empty texts have an empty array. Other columns stay as they are.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        parts = [shared.value.encode([t.as_py() or "" for t in texts[at:at + AT_ONCE]])
                 for at in range(0, len(texts), AT_ONCE)]
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    # Spark evaluates a deterministic function again for each use of its result.
    return docs.withColumn(ids_col, encode.asNondeterministic()(F.col(text_col)))


def with_decoded(docs: DataFrame, pieces: Pieces, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with the text that each array of ids stands for; a null array gives an empty text."""
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)

    @arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([shared.value.decode(i.values.to_numpy().tolist() if i.is_valid else [])
                         for i in ids], pa.string())

    return docs.withColumn(text_col, decode(F.col(ids_col)))


def with_round_trip(docs: DataFrame, pieces: Pieces, text_col: str = "text", name: str = "round_trip") -> DataFrame:
    """``docs`` with (ids, decoded) for each whole text, to see what a vocabulary keeps of it.

    The ids are those of ``with_ids``, and ``decoded`` is the text they stand
    for. Both are made in one pass, so the ids are not sent to Python again.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    kind = pa.struct([("ids", pa.list_(pa.int32())), ("decoded", pa.string())])

    @arrow_udf("struct<ids:array<int>,decoded:string>")
    def convert(texts: pa.Array) -> pa.Array:
        parts = []
        for at in range(0, len(texts), AT_ONCE):
            ids = shared.value.encode([t.as_py() or "" for t in texts[at:at + AT_ONCE]])
            decoded = [shared.value.decode(i.values.to_numpy().tolist()) for i in ids]
            parts.append(pa.StructArray.from_arrays([ids, pa.array(decoded, pa.string())], fields=list(kind)))
        return pa.concat_arrays(parts) if parts else pa.array([], kind)

    return docs.withColumn(name, convert(F.col(text_col)))
