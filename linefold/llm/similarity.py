"""Groups of documents that share most of their word shingles: an exact Jaccard join.

Two sets can only be similar if they meet in their prefixes, the fifth of their
shingles that comes first in an order shared by all documents. The order puts
shingles that many documents share last, so common passages make no candidates.

Documents with the same prefix and size are one group, and groups are joined on
the shingles of their prefixes. A family of thousands of near copies would make
millions of pairs; so each group is first compared with the most central one under
each shingle, and only what these links leave apart is compared pair by pair.
Every candidate is verified on the whole sets.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linefold.llm.store import stored
from linefold.llm.textwords import SPACED, find_words, mix, slices, window_hashes
from linefold.operators.components import component_labels

SHINGLE_WORDS = 5
#: Cells of the table that tells common shingles, and the parts it is summed in.
CELLS, BLOCKS = 1 << 23, 512
#: Size, as a power of two, of the tables of bits that spare most rows a shuffle.
BITS = 26
#: Size of the bits that tell most dissimilar sets apart.
PARITY_LONGS = 32


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text, in the order of text and hash, and the text of each.

    A text of fewer words is one shingle; one without words has none.
    """
    words = find_words(texts, SPACED)
    hashes, rows, firsts, counts = words.hashes(), words.rows, words.firsts, words.counts
    found = window_hashes(hashes, SHINGLE_WORDS)
    inside = np.flatnonzero(rows[: len(found)] == rows[len(rows) - len(found) :])
    values, of = [found[inside]], [rows[inside]]
    for length in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(counts == length)
        if len(short):
            values.append(window_hashes(hashes, length)[firsts[short]])
            of.append(short)
    values, of = np.concatenate(values), np.concatenate(of)
    bits = np.uint64(max(len(texts).bit_length(), 1))
    keys = of.astype(np.uint64) << (np.uint64(64) - bits) | values >> bits
    order = np.argsort(keys, kind="stable")
    new = np.ones(len(order), bool)
    new[1:] = keys[order][1:] != keys[order][:-1]
    return values[order][new], of[order][new]


def _cells(values: np.ndarray) -> np.ndarray:
    return (mix(values) >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)


def common_shingles(documents: DataFrame) -> np.ndarray:
    """For each cell of a fixed number, a rank by how many shingles fall in it; 0 unless that is more than chance explains."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for part in slices(batch):
                np.add.at(total, _cells(shingles(part.column("text"))[0]), 1)
        if total.any():
            yield _blocks(dict(enumerate(total.reshape(BLOCKS, -1))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                totals[block] = totals.get(block, 0) + _unpacked(counts)
        yield _blocks(totals)

    schema = "block int, counts binary"
    summed = documents.select(F.col("text").cast("string")).mapInArrow(count, schema).repartition("block").mapInArrow(add, schema)
    counts = np.zeros((BLOCKS, CELLS // BLOCKS), np.uint32)
    for block, part in summed.toLocalIterator():
        counts[block] = _unpacked(part)
    usual = counts.mean()
    # a power of two tells enough
    ranks = np.zeros(counts.size, np.uint8)
    common = np.flatnonzero(counts.ravel() > usual + 6 * np.sqrt(usual) + 2)
    ranks[common] = 1 + 4 * np.log2(counts.ravel()[common])
    return ranks


def _blocks(counts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts, pa.int32()), pa.array([zlib.compress(np.minimum(x, 0xFFFFFFFF).astype(np.uint32).tobytes(), 1) for x in counts.values()], pa.binary())], ["block", "counts"])


def _unpacked(counts: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(counts), np.uint32).astype(np.uint64)


def prefixes(documents: DataFrame, common: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, whole (identifies the set), prefix (identifies size and prefix), the prefix's tokens in order, and parity."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, rows = shingles(part.column("text"))
                counts = np.bincount(rows, minlength=len(part))
                frequent = shared.value[_cells(values)]
                parity = _parity(values, rows, len(part))
                order = np.lexsort((frequent, rows)) if frequent.any() else slice(None)
                tokens = values[order]
                starts = np.cumsum(counts) - counts
                kept = np.where(counts, counts // 5 + 1, 0)
                tokens = tokens[np.arange(len(tokens)) - np.repeat(starts, counts) < np.repeat(kept, counts)]
                offsets = np.concatenate([[0], np.cumsum(kept)])
                empty = counts == 0
                size = mix(counts.astype(np.uint64))
                whole, prefix = (_sums(x, n) + size for x, n in ((values, counts), (tokens, kept)))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array(counts, pa.int64()),
                        pa.array(whole.view(np.int64), mask=empty),
                        pa.array(prefix.view(np.int64), mask=empty),
                        pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(tokens.view(np.int64))),
                        pa.ListArray.from_arrays(pa.array(np.arange(len(part) + 1) * PARITY_LONGS, pa.int32()), pa.array(parity)),
                    ],
                    ["doc_id", "n_shingles", "whole", "prefix", "tokens", "parity"],
                )

    schema = "doc_id long, n_shingles long, whole long, prefix long, tokens array<long>, parity array<long>"
    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def _parity(values: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """For each row, whether an odd number of its shingles falls in each of some cells, as bits.

    Two sets differ in at least as many shingles as their bits do.
    """
    cells = rows * (64 * PARITY_LONGS) + (values >> np.uint64(64 - (64 * PARITY_LONGS).bit_length() + 1)).astype(np.int64)
    starts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])) if len(cells) else cells
    odd = cells[starts[np.diff(np.append(starts, len(cells))) % 2 == 1]]
    return np.bincount(odd >> 3, 1 << (odd & 7), size * 8 * PARITY_LONGS).astype(np.uint8).view(np.int64)


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """For each run of counts values, a hash that doesn't depend on their order."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(values ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64)])
    ends = np.cumsum(counts)
    return sums[ends] - sums[ends - counts]


class Marks:
    """A table of bits, of fixed size, for the hashes that occur somewhere. It may also have others."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, frame: DataFrame, column: str) -> Marks:
        cell = F.shiftrightunsigned(column, 64 - BITS) + 1
        parts = frame.groupBy(F.bitmap_bucket_number(cell).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(cell)).alias("bits"))
        table = np.zeros((1 << BITS) // 8, np.uint8)
        for bucket, part in parts.toLocalIterator():
            table[(bucket - 1) * len(part) : bucket * len(part)] = np.frombuffer(part, np.uint8)
        return cls(table)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        cells = (hashes.view(np.uint64) >> np.uint64(64 - BITS)).astype(np.int64)
        return (self.bits[cells >> 3] >> (cells & 7).astype(np.uint8) & 1).astype(bool)


def _near(a: Column, b: Column) -> Column:
    """Whether sets of a.n and b.n that first meet at a.at and b.at of their order can be similar."""
    rest = F.abs((a["n"] - a["at"]) - (b["n"] - b["at"]))
    return 9 * (a["at"] + b["at"] + rest) <= a["n"] + b["n"]


def similar_documents(documents: DataFrame) -> DataFrame:
    """doc_id, n_shingles and component_id of every document.

    Documents are linked if their sets of five-word shingles (A-Z lower-cased)
    have a Jaccard similarity of 0.8 or more; component_id is the smallest doc_id
    that links lead to. A null text, or one without words, is linked with nothing.
    """
    signed = stored(prefixes(documents, common_shingles(documents)), "shingle_prefixes")
    groups = signed.where("prefix is not null").groupBy("prefix").agg(
        F.min("whole").alias("id"), F.max("whole").alias("other"), F.min_by("doc_id", "whole").alias("doc_id"),
        F.any_value("n_shingles").alias("n"), F.any_value("tokens").alias("tokens"), F.min_by("parity", "whole").alias("parity"),
    )
    groups = stored(groups, "prefix_groups")
    mixed = groups.where("id <> other").select("prefix", "id")
    members = stored(signed.join(mixed, "prefix").groupBy("id", "whole").agg(F.min("doc_id").alias("doc_id"), F.any_value("n_shingles").alias("n"), F.any_value("parity").alias("parity")), "group_members")
    met = stored(_meetings(groups), "shared_shingles")

    owners = groups.select("id", "doc_id", "n", "parity").union(members.where("id <> whole").select("whole", "doc_id", "n", "parity"))
    central = met.where(_near(F.col("group"), F.col("hub"))).select(F.col("group.id").alias("a"), F.col("hub.id").alias("b")).union(members.select("id", "whole"))
    links = _verified(central, owners, documents)
    links = links.union(_verified(_apart(met, members, component_labels(links)), owners, documents))
    labels = component_labels(links).toDF("whole", "component")
    labelled = signed.join(labels, "whole", "left").select("doc_id", "n_shingles", F.coalesce("component", "whole").alias("component"))
    firsts = labelled.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"), F.count("*").alias("n"))
    firsts = stored(firsts.where("n > 1").drop("n"), "components")
    return labelled.join(firsts, "component", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _meetings(groups: DataFrame) -> DataFrame:
    """token, group and hub for each group that meets others under a shingle of its prefix.

    The hub is the group in which the shingle comes earliest. Most shingles are in
    one group only; a table of bits of fixed size drops nearly all of these before
    the others are gathered.
    """
    again = groups.select(F.explode("tokens").alias("token")).groupBy("token").count().where("count > 1")
    shared = groups.sparkSession.sparkContext.broadcast(Marks.of(again, "token"))

    def open_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens, lengths = batch.column("tokens").flatten(), np.diff(batch.column("tokens").offsets)
            kept = np.flatnonzero(shared.value.has(tokens.to_numpy()))
            rows = np.repeat(np.arange(len(batch)), lengths)[kept]
            at = kept - (np.cumsum(lengths) - lengths)[rows]
            columns = [batch.column(name).take(pa.array(rows)) for name in ("n", "id", "doc_id")]
            yield pa.RecordBatch.from_arrays([tokens.take(pa.array(kept)), pa.array(at, pa.int64()), *columns], ["token", "at", "n", "id", "doc_id"])

    postings = groups.select("tokens", "n", "id", "doc_id").mapInArrow(open_up, "token long, at long, n long, id long, doc_id long")
    postings = postings.select("token", F.struct("at", "n", "id", "doc_id").alias("group"))
    hubs = postings.groupBy("token").agg(F.min("group").alias("hub"), F.count("*").alias("groups")).where("groups > 1")
    group, hub = F.col("group"), F.col("hub")
    # beyond a quarter of its size, a set has no similar one left to meet
    near = F.when(F.col("groups") == 2, _near(group, hub)).otherwise(4 * (group["at"] + hub["at"]) <= group["n"])
    return postings.join(hubs, "token").where((group["id"] != hub["id"]) & near).select("token", "group", "hub")


def _apart(met: DataFrame, members: DataFrame, labels: DataFrame) -> DataFrame:
    """Candidate pairs of sets that no link has joined, and that haven't been compared.

    Of two groups under a shingle that are in different components, one isn't in
    the component of the shingle's hub. Only those are joined with the others.
    """
    labels = labels.toDF("whole", "component")
    named = members.join(labels, "whole", "left").select("id", "whole", F.coalesce("component", "whole").alias("component"))
    split = named.groupBy("id").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high")
    ids = met.select("group.id").union(met.select("hub.id")).distinct().join(labels, F.col("id") == F.col("whole"), "left")
    # a group whose members are in several components has none itself
    mixed = members.select("id").distinct().withColumn("mixed", F.lit(True))
    ids = ids.join(split, "id", "left").join(mixed, "id", "left").select(
        "id", F.when(F.col("low").isNull(), F.coalesce("component", "id")).alias("component"), F.coalesce("mixed", F.lit(False)).alias("mixed")
    )
    ids = stored(ids, "group_components")
    rows = met.join(ids.toDF("of", "component", "mixed"), F.col("group.id") == F.col("of"))
    rows = rows.join(ids.toDF("of_hub", "hub_component", "hub_mixed"), F.col("hub.id") == F.col("of_hub"))
    # a hub has been compared with one member of each group, which isn't enough where either has several
    joined = F.coalesce(F.col("component") == F.col("hub_component"), F.lit(False))
    hubs = rows.where((F.col("mixed") | F.col("hub_mixed")) & ~joined).withColumns({"group": F.col("hub"), "component": F.col("hub_component")})
    columns = ["token", "group", "hub", "component", "hub_component"]
    rows = rows.select(columns).union(hubs.select(columns).distinct())
    outside = rows.where("component is null or hub_component is null or component <> hub_component")
    a, b = (frame.select("token", F.col("group").alias(name), F.col("component").alias(f"{name}_in")) for frame, name in ((outside, "a"), (rows, "b")))
    pairs = a.join(b, "token").where((F.col("a.id") != F.col("b.id")) & ~F.coalesce(F.col("a_in") == F.col("b_in"), F.lit(False)) & _near(F.col("a"), F.col("b")))
    pairs = pairs.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
    for name in ("a", "b"):
        pairs = pairs.join(named.select(F.col("id").alias(name), F.col("whole").alias(f"{name}_member")), name, "left")
    between = pairs.select(F.coalesce("a_member", "a"), F.coalesce("b_member", "b"))
    left, right = named.toDF("id", "a", "a_in"), named.toDF("id", "b", "b_in")
    return between.union(left.join(right, "id").where("a < b and a_in <> b_in").select("a", "b")).toDF("a", "b")


def _sets(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """whole and shingles of each document's set, for the wanted doc_ids and a few others.

    The texts are read where they are stored, and only the sets are passed on.
    """
    shared = documents.sparkSession.sparkContext.broadcast(Marks.of(wanted.select(F.xxhash64("doc_id").alias("key")), "key"))

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.filter(pa.array(shared.value.has(batch.column("key").to_numpy())))):
                values, rows = shingles(part.column("text"))
                counts = np.bincount(rows, minlength=len(part))
                whole = _sums(values, counts) + mix(counts.astype(np.uint64))
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array(whole.view(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(values.view(np.int64)))], ["whole", "shingles"])

    keyed = documents.select(F.xxhash64(F.col("doc_id").cast("long")).alias("key"), F.col("text").cast("string"))
    return keyed.mapInArrow(collect, "whole long, shingles array<long>")


def _verified(pairs: DataFrame, owners: DataFrame, documents: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets with a similarity of 0.8 or more.

    owners has the size, the parity bits and a document of each set. The sets
    themselves are compared where the bits allow for that similarity.
    """
    a, b = pairs.columns
    pairs = pairs.where(F.col(a) != F.col(b)).select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b")).distinct()
    for name in ("a", "b"):
        pairs = pairs.join(owners.select(F.col("id").alias(name), F.struct("n", "parity").alias(f"{name}_is")), name)
    apart = sum(F.bit_count(F.col("a_is.parity")[i].bitwiseXOR(F.col("b_is.parity")[i])) for i in range(PARITY_LONGS))
    pairs = stored(pairs.where(9 * apart <= F.col("a_is.n") + F.col("b_is.n")).select("a", "b"), "candidate_pairs")
    ids = pairs.select("a").union(pairs.select("b")).toDF("id")
    sets = stored(_sets(documents, owners.join(ids, "id", "left_semi")), "shingle_sets")
    joined = pairs.join(sets.toDF("a", "a_set"), "a").join(sets.toDF("b", "b_set"), "b")
    both = F.size(F.array_intersect("a_set", "b_set"))
    return stored(joined.where(100 * both >= 80 * (F.size("a_set") + F.size("b_set") - both)).select("a", "b"), "links")


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """The documents with one row left of each group that similar_documents finds.

    Rows are numbered rather than told apart by their id, so repeated rows count as
    copies too. The first of a group stays.
    """
    numbered = stored(documents.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("doc_id")), "numbered_documents")
    groups = similar_documents(numbered.select("doc_id", "document.text"))
    later = stored(groups.where("doc_id <> component_id").select("doc_id"), "near_copies")
    return numbered.join(later, "doc_id", "left_anti").select("document.*")
