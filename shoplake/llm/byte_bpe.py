"""Byte-level BPE token ids through a SentencePiece model, and the bytes they stand for.

A byte-level vocabulary gives each token's bytes and rank. Written with one printable character
per byte, the tokens are the pieces of a SentencePiece BPE model that merges the piece with the
best score first; the negative rank is that score. The model is serialised from the vocabulary
alone, nothing is trained, and a piece's number is the token's id.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.common import documents

# How the vocabulary's makers cut a text before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# No match reaches from a visible character to white space after it, so a text may be cut there.
EDGE = r"(?<=\S)\s"
CHUNK = 1 << 20
# Parts remembered by a worker, and the longest one worth remembering: tens of megabytes at most.
CACHED_PARTS = 200_000
CACHED_LENGTH = 24


def byte_characters() -> str:
    """One printable character for each byte: itself if Latin-1 prints it, else one from U+0100 on."""
    printed = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return "".join(chr(b if b in printed else next(others)) for b in range(256))


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file (base64 token, space, rank a line) in order of their ranks 0, 1, 2..."""
    with open(path, "rb") as lines:
        ranks = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, lines)}
    return [ranks[k] for k in range(len(ranks))]


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised BPE model whose piece ids are the tokens' ranks; texts are taken as they are."""
    from sentencepiece import sentencepiece_model_pb2 as pb
    model = pb.ModelProto()
    characters = byte_characters()
    for rank, token in enumerate(tokens):
        model.pieces.add(piece=token.decode("latin-1").translate(characters), score=-rank)
    model.pieces.add(piece="<unk>", type=pb.ModelProto.SentencePiece.UNKNOWN)  # asked for by the format
    model.trainer_spec.model_type = pb.TrainerSpec.BPE
    spec = model.normalizer_spec
    spec.name = "identity"
    spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
    return model.SerializeToString()


def chunks(text: str, size: int = CHUNK) -> Iterator[str]:
    """A long text in parts of about ``size`` characters whose tokens are those of the whole text."""
    import regex
    start = 0
    while len(text) - start > size and (edge := regex.compile(EDGE).search(text, start + size)):
        yield text[start:edge.start()]
        start = edge.start()
    yield text[start:]


class Encoder:
    """Encodes texts part by part, remembering the ids of the first short parts it sees."""

    def __init__(self, model: bytes):
        import regex
        from sentencepiece import SentencePieceProcessor
        self.pieces = SentencePieceProcessor(model_proto=model)
        self.split = regex.compile(SPLIT).findall
        self.characters = byte_characters()
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([self._encode(part) for part in chunks(text)])

    def _encode(self, text: str) -> np.ndarray:
        parts = self.split(text)
        new = list(set(parts).difference(self.known))
        if new:
            as_pieces = [part.encode().decode("latin-1").translate(self.characters) for part in new]
            for part, ids in zip(new, self.pieces.encode(as_pieces, num_threads=1)):
                self.known[part] = array("i", ids).tobytes()
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32)
        full = len(self.known) > CACHED_PARTS
        for part in new:
            if full or len(part) > CACHED_LENGTH:
                del self.known[part]
        return ids


def default_ranks() -> str:
    """The 50k rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def encode(docs: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Add ``ids``, the token ids of each whole text, to documents with a text column.

    A null or empty text has no ids. An input column named ids is replaced; all others, and
    repeated rows, stay as they are.
    """
    model = sentencepiece_model(read_ranks(ranks_file or default_ranks()))

    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(model)
        for texts in batches:
            ids = [encoder.encode(text.as_py() or "") for text in texts]
            ends = np.cumsum([0, *map(len, ids)])
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate([*ids, []]), pa.int32()))

    return docs.withColumn("ids", ids_of("text"))


def decode(rows: DataFrame, ranks_file: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` of the same vocabulary stand for; null ids give null.

    They are bytes, as a token may end within a character. An input column named decoded is replaced.
    """
    model = sentencepiece_model(read_ranks(ranks_file or default_ranks()))

    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        from sentencepiece import SentencePieceProcessor
        pieces = SentencePieceProcessor(model_proto=model)
        back = {ord(c): b for b, c in enumerate(byte_characters())}
        tokens = [pieces.id_to_piece(k).translate(back).encode("latin-1") for k in range(len(pieces) - 1)]
        for batch in batches:
            ids = batch.flatten().to_numpy()
            ends = np.cumsum(batch.value_lengths().fill_null(0).to_numpy()).tolist()
            yield pa.array([b"".join(map(tokens.__getitem__, ids[a:b].tolist())) if valid else None
                            for a, b, valid in zip([0, *ends], ends, batch.is_valid().to_pylist())], pa.binary())

    return rows.withColumn("decoded", bytes_of("ids"))


def byte_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents, decode them again and return the length and checksums of both."""
    coded = decode(encode(documents(spark, root).select("doc_id", "text")).select("doc_id", "ids"))
    return coded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
