"""Link documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

The join is exact and depends on the sizes of the sets.

* Documents with equal sets form one class, and only classes are compared.
* A set with too many shingles that no other class has can't reach the
  similarity.  One pass over half of all shingles finds these sets; most
  documents end here.
* Light sets are so small that all their subsets that a partner could share can
  be listed.  Classes with a common subset of sufficient size are linked.
* Heavy sets are put into inverted lists, one for each of their rarest shingles;
  two similar sets meet in at least one list.  Sets that meet form families, and
  each family is compared by scanning the lists of all its shingles.

Light and heavy sets part where listing subsets costs more than scanning lists.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .components import connected_components
from .staging import staged
from .words import group_bounds, mix, slices, span_hashes, text_bytes, window_hashes, word_spans

WORDS = 5
FAMILY_ROWS = 1500
FAMILY_SHINGLES = 2_000_000
COLUMNS = 2048
# Stands for two or more classes in a list of a shingle's classes.
SEVERAL = np.int64(np.iinfo(np.int64).min)


def spare(size: int) -> int:
    """How many of its shingles a set may have alone and still be similar to another set."""
    return size // 5


def subsets(size: int) -> int:
    """How many subsets a set of this size can share with a similar one."""
    return sum(comb(size, missing) for missing in range(spare(size) + 1))


def light_limit() -> int:
    """The largest size for which listing subsets costs no more than lists, which handle each shingle
    about twice: once to count it and once to scan it."""
    size = 1
    while subsets(size + 1) <= 2 * (size + 1):
        size += 1
    return size


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as 64-bit hashes, sorted within each text, and the bounds between texts.

    A text with fewer than five words has one shingle, the whole sequence; one
    without words has none.
    """
    data, offsets = text_bytes(texts)
    starts, ends, owner = word_spans(data, offsets)
    hashes = span_hashes(data, starts, ends, lower=True)
    whole = np.flatnonzero(owner[WORDS - 1:] == owner[:len(owner) - WORDS + 1]) if len(owner) >= WORDS else np.zeros(0, np.int64)
    shingles, owners = [window_hashes(hashes, WORDS)[whole]], [owner[whole]]
    count = np.bincount(owner, minlength=len(texts))
    first = np.searchsorted(owner, np.arange(len(texts)))
    for size in range(1, WORDS):
        short = np.flatnonzero(count == size)
        shingles.append(window_hashes(hashes, size)[first[short]] + np.uint64(size))
        owners.append(short)
    shingles, owners = np.concatenate(shingles), np.concatenate(owners)
    order = np.lexsort((shingles, owners))
    shingles, owners = shingles[order], owners[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owners[1:] != owners[:-1])
    return shingles[new], np.searchsorted(owners[new], np.arange(len(texts) + 1))


def set_classes(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One number per text, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles + np.uint64(77)), dtype=np.uint64)])[bounds]
    return mix(np.diff(sums) + np.diff(bounds).astype(np.uint64)).view(np.int64)


def combined_postings(shingles: np.ndarray, classes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct shingle of some texts with its class, or SEVERAL, and how many of each class's shingles have several.

    ``owner`` is the text of each shingle.  The count stands at the first text of a class.
    """
    order = np.argsort(shingles)
    shingles, owner = shingles[order], owner[order]
    cuts = group_bounds(shingles)
    if not len(shingles):
        return shingles, np.zeros(0, np.int64), np.zeros(len(classes), np.int64)
    least = np.minimum.reduceat(classes[owner], cuts[:-1])
    several = least != np.maximum.reduceat(classes[owner], cuts[:-1])
    shared = np.zeros(len(classes), dtype=np.int64)
    first = np.unique(classes, return_index=True)[1]
    shared[first] = np.bincount(owner[np.repeat(several, np.diff(cuts))], minlength=len(classes))[first]
    return shingles[cuts[:-1]], np.where(several, SEVERAL, least), shared


def classes_with_shared_counts(documents: DataFrame) -> DataFrame:
    """A row (doc_id, class, size, half, shared) per document, and rows (class, shared) per class.

    ``half`` counts a set's even shingles.  The sum of ``shared`` over a class is
    at least the number of them that another class has too; it is more if copies
    of the class were read apart.  Even shingles travel to one of many parts by
    their hash, as packed arrays.  Texts read together send each shingle once, so
    one that very many texts share doesn't fill its part.
    """
    parts = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = ["part", "doc_id", "class", "size", "half", "shared", "shingles", "classes"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch):
                shingles, bounds = shingle_sets(texts.column("text"))
                classes, size = set_classes(shingles, bounds), np.diff(bounds)
                even = shingles & np.uint64(1) == 0
                half = np.diff(np.concatenate([[0], np.cumsum(even)])[bounds])
                even, sent, shared = combined_postings(shingles[even], classes, np.repeat(np.arange(len(texts)), size)[even])
                part = (classes.view(np.uint64) + np.arange(len(texts), dtype=np.uint64)) % np.uint64(parts)
                none = pa.nulls(len(texts), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part.astype(np.int32)), texts.column("doc_id"), pa.array(classes), pa.array(size), pa.array(half), pa.array(shared), none, none],
                    names=names)
                part = (even >> np.uint64(1) & np.uint64(0x7FFFFFFF)) % np.uint64(parts)
                order = np.argsort(part.astype(np.int32), kind="stable")
                high, sent, part = (even >> np.uint64(32)).astype(np.uint32)[order], sent[order], part[order]
                cuts = group_bounds(part)
                ranges = list(zip(cuts[:-1], cuts[1:])) if len(part) else []
                empty = pa.nulls(len(ranges), pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part[cuts[:-1]].astype(np.int32) if ranges else [], pa.int32()), empty, empty, empty, empty, empty,
                     pa.array([high[a:b].tobytes() for a, b in ranges], pa.binary()),
                     pa.array([sent[a:b].tobytes() for a, b in ranges], pa.binary())], names=names)

    def counted(table: pa.Table) -> pa.Table:
        lists = table.filter(table["shingles"].is_valid())
        shingles = np.frombuffer(b"".join(lists["shingles"].to_pylist()), dtype=np.uint32)
        owner = np.frombuffer(b"".join(lists["classes"].to_pylist()), dtype=np.int64)
        order = np.lexsort((owner, shingles))
        shingles, owner = shingles[order], owner[order]
        cuts = group_bounds(shingles)
        several = owner[cuts[:-1]] != owner[cuts[1:] - 1] if len(shingles) else np.zeros(0, bool)
        first = np.ones(len(shingles), dtype=bool)
        first[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
        classes, shared = np.unique(owner[np.repeat(several, np.diff(cuts)) & first & (owner != SEVERAL)], return_counts=True)
        rows = table.filter(table["class"].is_valid()).select(["doc_id", "class", "size", "half", "shared"])
        none = pa.nulls(len(classes), pa.int64())
        return pa.concat_tables([rows, pa.table([none, pa.array(classes), none, none, pa.array(shared)], names=rows.column_names)])

    schema = "part int, doc_id long, class long, size long, half long, shared long, shingles binary, classes binary"
    return (documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, schema)
            .groupBy("part").applyInArrow(counted, "doc_id long, class long, size long, half long, shared long"))


def candidate_sets(documents: DataFrame, classes: DataFrame) -> DataFrame:
    """class, size and shingles of every class that may have a partner."""
    rows = classes.groupBy("class").agg(F.min("doc_id").alias("doc_id"), F.max("size").alias("size"), F.max("half").alias("half"),
                                        F.coalesce(F.sum("shared"), F.lit(0)).alias("shared"))
    wanted = rows.where((F.col("size") > 0) & (F.col("half") - F.col("shared") <= F.floor(F.col("size") / 5))).select("doc_id", "class")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in slices(batch):
                shingles, bounds = shingle_sets(texts.column("text"))
                found = set_classes(shingles, bounds)
                sets = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
                rows = pa.RecordBatch.from_arrays([pa.array(found), pa.array(np.diff(bounds)), sets], names=["class", "size", "shingles"])
                yield rows.filter(pa.array(found == texts.column("class").to_numpy()))

    return (documents.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("text", "class")
            .mapInArrow(read, "class long, size long, shingles array<long>").dropDuplicates(["class"]))


def light_links(sets: DataFrame) -> DataFrame:
    """Links between light sets: each class with the smallest one that has the same subset.

    If two sets with a common subset are similar enough, both are also similar
    enough to the smallest set with it, so no other pairs are needed.
    """
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for number, size, shingles in zip(*(batch.column(name).to_pylist() for name in ("class", "size", "shingles"))):
                spread = mix(np.array(shingles, dtype=np.int64).view(np.uint64)).tolist()
                for missing in range(spare(size) + 1):
                    rows += [(number, size, size - missing, (sum(spread) - sum(left)) % (1 << 64) - (1 << 63))
                             for left in combinations(spread, missing)]
            columns = list(zip(*rows)) or [[]] * 4
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], names=["class", "size", "common", "subset"])

    rows = (sets.where(F.col("size") <= light_limit())
            .mapInArrow(listed, "class long, size long, common long, subset long"))
    smallest = rows.groupBy("subset", "common").agg(F.min(F.struct("size", "class")).alias("smallest"))
    return (rows.join(smallest, ["subset", "common"])
            .where(4 * (F.col("size") + F.col("smallest.size")) <= 9 * F.col("common"))
            .select(F.col("class").alias("a"), F.col("smallest.class").alias("b")))


def list_edges(sets: DataFrame) -> DataFrame:
    """Edges that connect all heavy sets that meet in an inverted list and are near in size.

    A set is listed under its rarest shingles, one more than it may have alone.
    Those that no other set has need no list.  In a list every set is tied to one
    set of its own size band and one of the next smaller band, not to all others.
    """
    heavy = sets.where(5 * F.col("size") >= 4 * (light_limit() + 1))
    postings = heavy.select("class", "size", F.explode("shingles").alias("shingle"))
    counts = postings.groupBy("shingle").agg(F.count("*").alias("sets")).where("sets > 1")
    shared = postings.join(counts, "shingle")
    by_class = (shared.groupBy("class", "size").agg(F.array_sort(F.collect_list(F.struct("sets", "shingle"))).alias("rarest"))
                .withColumn("listed", F.floor(F.col("size") / 5) + 1 - (F.col("size") - F.size("rarest"))).where("listed > 0"))
    band = F.floor(F.log(F.col("size")) / F.log(F.lit(1.2501)))
    listed = by_class.select("class", band.alias("band"), F.explode(F.slice("rarest", F.lit(1), F.col("listed").cast("int"))).alias("entry"))
    listed = listed.select("class", "band", "entry.shingle")
    heads = listed.groupBy("shingle", "band").agg(F.min("class").alias("head"))
    near = listed.select("class", "shingle", F.explode(F.array("band", F.col("band") - 1)).alias("band"))
    return near.join(heads, ["shingle", "band"]).select(F.col("class").alias("a"), F.col("head").alias("b"))


def similar_rows(shingles: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Which sets are similar, as a square matrix, by counting common shingles over all inverted lists."""
    owner = np.repeat(np.arange(len(size)), size)
    order = np.argsort(shingles)
    cuts = group_bounds(shingles[order])
    length = np.diff(cuts)
    column = np.repeat(np.cumsum(length > 1) - 1, length)
    kept = np.repeat(length > 1, length)
    column, owner = column[kept], owner[order][kept]
    common = np.zeros((len(size), len(size)), dtype=np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        present = np.zeros((len(size), COLUMNS), dtype=np.float32)
        present[owner[a:b], column[a:b] - start] = 1
        common += present @ present.T
    np.fill_diagonal(common, size)
    return 9 * common >= 4 * (size[:, None] + size[None, :])


def heavy_links(sets: DataFrame, families: DataFrame) -> DataFrame:
    """Links between similar sets of a family; each set is linked to one that it is connected with.

    A large family is cut into blocks, and each pair of blocks is compared on its own.
    """
    member = families.union(families.select("root", "root").distinct()).toDF("class", "family")
    rows = sets.join(member, "class")
    blocks = F.ceil(F.greatest(F.count("*") / FAMILY_ROWS, F.sum("size") / FAMILY_SHINGLES))
    rows = rows.join(rows.groupBy("family").agg(blocks.alias("blocks")), "family")
    own = F.pmod(F.xxhash64("class"), "blocks")
    # With one block there is one group; otherwise each set meets every other block.
    other = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda x: x != own))
    rows = rows.withColumn("other", F.explode(other)).select(
        "family", F.least(own, "other").alias("low"), F.greatest(own, "other").alias("high"), "class", "size", "shingles")

    def linked(table: pa.Table) -> pa.Table:
        classes, size = table["class"].to_numpy(), table["size"].to_numpy()
        similar = similar_rows(table["shingles"].combine_chunks().flatten().to_numpy(), size)
        root, before = np.arange(len(size)), None
        while before is None or (root != before).any():
            before = root
            root = np.where(similar, root[None, :], len(size)).min(axis=1)
        away = root != np.arange(len(size))
        return pa.table({"a": classes[away], "b": classes[root[away]]})

    return rows.groupBy("family", "low", "high").applyInArrow(linked, "a long, b long")


def join_similar(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles (size of its set) and component_id of every document.

    A component holds all documents that links connect, and is named for its
    smallest doc_id.  A document without links, or without words, is a component
    of its own; so is a null text.  A null doc_id gets the component of its equal
    texts, if any.  Other columns are ignored; repeated rows give repeated
    results.  Sets are compared by 64-bit hashes.
    """
    classes = staged(classes_with_shared_counts(documents), "classes")
    sets = staged(candidate_sets(documents, classes), "sets")
    families = connected_components(list_edges(sets))
    links = light_links(sets).union(heavy_links(sets, families))
    roots = connected_components(links)
    rows = classes.where("size is not null")
    first = rows.where("size > 0").groupBy("class").agg(F.min("doc_id").alias("first_id"))
    rooted = first.join(roots, F.col("class") == F.col("node"), "left").select(
        "class", "first_id", F.coalesce("root", "class").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select(F.col("class").alias("set_class"), "component_id")
    return (rows.join(named, (F.col("class") == F.col("set_class")) & (F.col("size") > 0), "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def drop_similar(documents: DataFrame) -> DataFrame:
    """One row of each group of similar documents, with all columns: that of the smallest doc_id, null last.

    Rows are told apart by id and text together, as an id may be null or stand on
    several texts.  Of rows equal in both, any one stays.  Documents without words
    all stay.
    """
    row = F.xxhash64("doc_id", "text")
    components = join_similar(documents.select(row.alias("doc_id"), "text")).where("n_shingles > 0")
    components = components.select(F.col("doc_id").alias("row"), "component_id").distinct()
    rows = documents.select(row.alias("row"), "doc_id").groupBy("row").agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    members = staged(rows.join(components, "row"), "similar-rows")
    first = members.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row", "copies")).alias("first"))
    first = staged(first.select("first.row", "first.copies"), "first-rows")
    others = members.join(first.where("copies = 1"), "row", "left_anti").select(F.col("row").alias("other_row"))
    repeated = first.where("copies > 1").select(F.col("row").alias("repeated_row"))
    single = documents.join(others, row == F.col("other_row"), "left_anti")
    return single.union(documents.join(repeated, row == F.col("repeated_row"), "left_semi").dropDuplicates(["doc_id", "text"]))


def ngram_join(spark: SparkSession, folder: str) -> DataFrame:
    """Components of similar documents over a folder of tables."""
    return join_similar(spark.read.parquet(f"{folder}/documents.parquet"))
