"""Pack documents into training sequences with lexically related neighbours.

Documents are ordered so that related ones lie near each other, and the order is
cut into shards of bounded size.  Each shard has a BM25 inverted index over its
documents' tokens.  A seed document opens a sequence, and its best-scored unused
neighbours fill it up.  The document that doesn't fit is cut; its rest opens the
next sequence and looks for neighbours of its own.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .related_order import DIMENSIONS, RelatedOrder, cells, distinct_tokens, signatures
from .staging import staged
from .tokens import encode, load_tokenizer, tokenizer_folder
from .words import group_bounds, slices

WINDOW = 2048
END_OF_DOCUMENT = 1
# A shard ends at this many tokens; every document counts for some more, which bounds the number of short ones.
SHARD_TOKENS = 2 << 20
TOKENS_PER_ROW = 64
REGION_BYTES = 8 << 20
MOST_REGIONS = 1024
# Signatures are added up as whole numbers, so that the sums don't depend on the order of rows.
SIGNATURE_UNIT = 1 << 12
BEST_FIRST = 64
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


class LexicalIndex:
    """BM25 over token ids, without end marks: postings by term, with each posting's weight worked out beforehand.

    Terms that many documents have are kept as rows over all documents, which add up faster than postings.
    """

    def __init__(self, documents: list[np.ndarray], k1: float = 1.2, b: float = 0.75):
        self.size = len(documents)
        lengths = np.array([len(ids) - 1 for ids in documents])
        packed = np.sort((np.repeat(np.arange(self.size, dtype=np.uint64), lengths) << np.uint64(32))
                         | np.concatenate([ids[:-1] for ids in documents]).astype(np.uint64))
        bounds = group_bounds(packed)
        packed, count = packed[bounds[:-1]], np.diff(bounds)
        document = (packed >> np.uint64(32)).astype(np.int64)
        self.term = (packed & np.uint64(0xFFFFFFFF)).astype(np.int64)
        self.starts = np.searchsorted(document, np.arange(self.size + 1))
        frequency = np.bincount(self.term)
        rarity = np.log1p((self.size - frequency + 0.5) / (frequency + 0.5))
        weight = rarity[self.term] * count * (k1 + 1) / (count + k1 * (1 - b + b * lengths[document] / max(lengths.mean(), 1e-9)))
        by_term = np.argsort(self.term, kind="stable")
        self.posting_document, self.posting_weight = document[by_term], weight[by_term]
        self.posting_starts = np.concatenate([[0], np.cumsum(frequency)])
        common = frequency > self.size / 8
        self.row = np.where(common, np.cumsum(common) - 1, -1)
        self.rows = np.zeros((int(common.sum()), self.size), dtype=np.float32)
        wide = common[self.term]
        self.rows[self.row[self.term[wide]], document[wide]] = weight[wide]

    def scores(self, seed: int) -> np.ndarray:
        """The score of every document for all terms of the seed."""
        terms = self.term[self.starts[seed]:self.starts[seed + 1]]
        rows = self.row[terms]
        total = self.rows[rows[rows >= 0]].sum(axis=0)
        postings = [slice(self.posting_starts[term], self.posting_starts[term + 1]) for term in terms[rows < 0]]
        if postings:
            total = total + np.bincount(np.concatenate([self.posting_document[p] for p in postings]),
                                        np.concatenate([self.posting_weight[p] for p in postings]), self.size)
        return total


def best_first(scores: np.ndarray, unused: np.ndarray) -> Iterator[int]:
    """Unused documents with a score, the best first; only as many are sorted as are asked for."""
    left, size = np.flatnonzero((scores > 0) & unused), BEST_FIRST
    while len(left):
        if len(left) > size:
            order = np.argpartition(-scores[left], size)
            block, left = np.sort(left[order[:size]]), left[order[size:]]
        else:
            block, left = left, left[:0]
        yield from block[np.argsort(-scores[block], kind="stable")].tolist()
        size *= 4


def pack(documents: list[np.ndarray], names: list[int]) -> list[tuple[int, int, int, int, int]]:
    """(document, start, length, sequence, offset) of every piece; each token lies in exactly one.

    Documents with the same name are copies, which aren't put beside each other
    while there are other neighbours.  All sequences but the last are full.  The last one is cut into sequences
    whose lengths are powers of two, which need no padding.
    """
    index = LexicalIndex(documents)
    unused = np.ones(len(documents), dtype=bool)
    pieces, sequence, filled, next_seed = [], 0, 0, 0
    neighbours, beside = iter(()), set()
    for _ in range(len(documents)):
        current = next((d for d in neighbours if names[d] not in beside), None)
        if current is None:
            while not unused[next_seed]:
                next_seed += 1
            current = next_seed
        unused[current] = False
        opens = not filled
        start, length = 0, len(documents[current])
        while start < length:
            taken = min(WINDOW - filled, length - start)
            pieces.append((current, start, taken, sequence, filled))
            start, filled = start + taken, filled + taken
            if filled == WINDOW:
                sequence, filled, opens = sequence + 1, 0, True
        if opens:
            neighbours, beside = best_first(index.scores(current), unused) if filled else iter(()), set()
        beside.add(names[current])
    return cut_last(pieces, sequence, filled)


def cut_last(pieces: list[tuple[int, int, int, int, int]], last: int, filled: int) -> list[tuple[int, int, int, int, int]]:
    """Cut the unfilled last sequence at powers of two, the largest first."""
    sizes = [1 << bit for bit in range(WINDOW.bit_length(), -1, -1) if filled >> bit & 1]
    ends = np.cumsum(sizes)
    out = [piece for piece in pieces if piece[3] < last]
    for document, start, length, _, offset in pieces[len(out):]:
        while length:
            part = int(np.searchsorted(ends, offset, side="right"))
            taken = min(length, int(ends[part]) - offset)
            out.append((document, start, taken, last + part, offset - int(ends[part]) + sizes[part]))
            start, length, offset = start + taken, length - taken, offset + taken
    return out


def token_rarity(tokens: DataFrame, rows: int, width: str, folder: str) -> np.ndarray:
    """How rare each token of the vocabulary is among all documents."""
    vocabulary = load_tokenizer(folder).max_token_value + 1

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequency = np.zeros(vocabulary, dtype=np.int64)
        for batch in batches:
            for _, ids in stored_tokens(batch, width):
                frequency += np.bincount(distinct_tokens(ids)[0], minlength=vocabulary)
        terms = np.flatnonzero(frequency)
        yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(frequency[terms])], names=["term", "documents"])

    found = tokens.select("tokens").mapInArrow(present, "term long, documents long").groupBy("term").agg(F.sum("documents").alias("documents")).toArrow()
    frequency = np.zeros(vocabulary)
    frequency[found["term"].to_numpy()] = found["documents"].to_numpy()
    return np.log((rows + 1) / (frequency + 1)).clip(0)


def related_order(tokens: DataFrame, regions: int, rarity: np.ndarray, width: str) -> RelatedOrder:
    """Learn from all documents how to order them.

    Documents with near signatures are added up to one cell, so what is learnt from has a bounded size.
    """
    sums = [f"v{i}" for i in range(DIMENSIONS)]

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids in stored_tokens(batch, width):
                vectors = signatures(ids, rarity)
                cell, own = np.unique(cells(vectors, regions), return_inverse=True)
                total = np.zeros((len(cell), DIMENSIONS), dtype=np.int64)
                np.add.at(total, own, np.rint(vectors * SIGNATURE_UNIT).astype(np.int64))
                size = np.bincount(own, [len(x) for x in ids], len(cell)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (cell, np.bincount(own, minlength=len(cell)), size, *total.T)],
                                                 names=["cell", "documents", "size", *sums])

    schema = ", ".join(f"{name} long" for name in ("cell", "documents", "size", *sums))
    found = (tokens.select("tokens").mapInArrow(summed, schema).groupBy("cell")
             .agg(*[F.sum(name).alias(name) for name in ("documents", "size", *sums)]).toArrow().sort_by("cell"))
    documents = found["documents"].to_numpy()
    vectors = np.stack([found[name].to_numpy() for name in sums], axis=1) / (documents[:, None] * SIGNATURE_UNIT)
    return RelatedOrder(vectors.astype(np.float32), documents, found["size"].to_numpy(), regions)


def stored_tokens(batch: pa.RecordBatch, width: str) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Parts of a batch of bounded size with the tokens of their documents."""
    for part in slices(batch, "tokens"):
        yield part, [np.frombuffer(tokens, dtype=width) for tokens in part.column("tokens").to_pylist()]


def document_tokens(texts: pa.Array, folder: str) -> list[np.ndarray]:
    """The tokens of each text with the end mark."""
    return [np.append(encode(text.as_py(), folder), END_OF_DOCUMENT).astype("<u4") for text in texts]


def pack_documents(documents: DataFrame, folder: str, with_ids: bool = True) -> DataFrame:
    """The pieces of all documents in sequences of at most 2048 tokens.

    A document is its text's tokens and an end mark; a null or empty text is the
    mark alone.  ``ids`` holds a piece's tokens, unless ``with_ids`` is off, and
    ``ids_crc32`` the check sum of their 32-bit little-endian form.  ``folder``
    has the tokenizer files, on every machine.  Other columns are ignored.
    Repeated rows, and rows with a null doc_id, are separate documents.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    size, rows = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0)), F.count("*")).first()
    regions = min(size // REGION_BYTES + 1, MOST_REGIONS)
    # Tokens travel in two bytes each if the vocabulary allows it.
    width = "<u2" if load_tokenizer(folder).max_token_value < 1 << 16 else "<u4"

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                ids = document_tokens(part.column("text"), folder)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("row"), pa.array([x.astype(width).tobytes() for x in ids], pa.binary())],
                                                 names=["doc_id", "row", "tokens"])

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, ids in stored_tokens(batch, width):
                yield pa.RecordBatch.from_arrays([pa.array(order.places(signatures(ids, rarity))), *part.columns], names=["place", *part.schema.names])

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, ids, size, sequence = [], [], 0, None
        for batch in batches:
            for doc_id, tokens, partition in zip(*(batch.column(name) for name in ("doc_id", "tokens", "partition"))):
                if sequence is None:
                    sequence = partition.as_py() << 32
                doc_ids.append(doc_id.as_py())
                ids.append(np.frombuffer(tokens.as_py(), dtype=width).astype("<u4"))
                size += len(ids[-1]) + TOKENS_PER_ROW
                if size >= SHARD_TOKENS:
                    pieces = packed_shard(doc_ids, ids, sequence, with_ids)
                    sequence = pieces.column("sequence_id")[-1].as_py() + 1
                    yield pieces
                    doc_ids, ids, size = [], [], 0
        if ids:
            yield packed_shard(doc_ids, ids, sequence, with_ids)

    # Stored, as they are read several times.  The row number parts equal rows.
    columns = "doc_id long, row long, tokens binary"
    tokens = staged(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(encoded, columns), "tokens")
    if regions > 1:
        rarity = token_rarity(tokens, rows, width, folder)
        order = related_order(tokens, regions, rarity, width)
        tokens = tokens.mapInArrow(placed, f"place long, {columns}")
    else:
        tokens = tokens.withColumn("place", F.lit(0))
    return (tokens.repartitionByRange("place", "doc_id", "row").sortWithinPartitions("place", "doc_id", "row")
            .select("doc_id", "tokens", F.spark_partition_id().alias("partition"))
            .mapInArrow(packed, PIECES + (", ids array<int>" if with_ids else "")))


def packed_shard(doc_ids: list[int | None], ids: list[np.ndarray], first_sequence: int, with_ids: bool) -> pa.RecordBatch:
    """The pieces of one shard's documents; sequences are numbered from ``first_sequence``."""
    known: dict[int, int] = {}
    names = [number if doc_id is None else known.setdefault(doc_id, number) for number, doc_id in enumerate(doc_ids)]
    pieces = pack(ids, names)
    document, start, length, sequence, offset = np.array(pieces, dtype=np.int64).T
    parts = [ids[d][s:s + n] for d, s, n, *_ in pieces]
    columns = {"doc_id": pa.array(doc_ids, pa.int64()).take(pa.array(document)),
               "start": start, "length": length, "ids_crc32": [zlib.crc32(part.tobytes()) for part in parts],
               "doc_tokens": np.array([len(x) for x in ids])[document], "sequence_id": first_sequence + sequence, "offset": offset}
    if with_ids:
        columns["ids"] = pa.array([part.astype(np.int32) for part in parts], pa.list_(pa.int32()))
    return pa.RecordBatch.from_pydict(columns)


def retrieval_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents of a folder of tables; returns the pieces with check sums instead of tokens."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer_folder(), with_ids=False)
